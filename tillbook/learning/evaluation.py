"""Evaluate predictions on holdout data against a simple baseline."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.rows import summarize
from tillbook.sources.files import join_path, write_bytes_atomically
from tillbook.sources.scratch import get_shared_dir

log = logging.getLogger(__name__)

QUALITY_DIR_CONFIG_KEY = "spark.tillbook.modelQuality.dir"
QUALITY_SCHEMA = (
    "name string, metric string, model double, baseline double, scored_at timestamp"
)


def _get_quality_folder(spark: SparkSession) -> str:
    return spark.conf.get(QUALITY_DIR_CONFIG_KEY, None) or join_path(
        get_shared_dir(spark), "model_quality"
    )


def read_quality_metrics(spark: SparkSession) -> DataFrame:
    """Read all reported model metrics from the shared directory, unless ``QUALITY_DIR_CONFIG_KEY`` overrides it."""
    return spark.read.schema(QUALITY_SCHEMA).json(_get_quality_folder(spark))


class Score(NamedTuple):
    """Model and baseline values of one metric; None where the metric is undefined."""

    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class Prediction:
    """A model's predictions and its holdout scores, keyed by metric name."""

    rows: DataFrame
    quality: Mapping[str, Score]

    def reported(self, name: str) -> DataFrame:
        """Log the quality metrics, persist them for ``read_quality_metrics``, and return the predictions."""
        spark = self.rows.sparkSession
        metadata = {"name": name, "scored_at": datetime.now(timezone.utc).isoformat()}
        for metric, score in self.quality.items():
            log.info(
                "%s: held-out %s is %s, against %s for the baseline",
                name,
                metric,
                *score,
            )
        records = (
            json.dumps(metadata | {"metric": metric} | score._asdict())
            for metric, score in self.quality.items()
        )
        write_bytes_atomically(
            spark,
            join_path(_get_quality_folder(spark), f"{uuid.uuid4().hex}.json"),
            "\n".join(records).encode(),
        )
        return self.rows


def compute_roc_auc(
    df: DataFrame, label_column: str, model: str, baseline: str
) -> Score:
    """The area under the ROC curve of two SQL scores with few distinct values each. Ties count half."""
    histogram = summarize(
        df.selectExpr(
            label_column, f"posexplode(array({model}, {baseline})) AS (side, score)"
        ),
        ["side", "score"],
        positives=f"double(count_if({label_column}))",
        negatives=f"double(count_if(NOT {label_column}))",
    )
    cumulative_negatives = "sum(negatives) OVER (PARTITION BY side ORDER BY score)"
    ranked_df = histogram.selectExpr(
        "*", f"{cumulative_negatives} - negatives / 2 AS beaten"
    )
    auc_df = summarize(
        ranked_df,
        ["side"],
        area="try_divide(sum(positives * beaten), sum(positives) * sum(negatives))",
    )
    auc_by_side = dict(auc_df.collect())
    return Score(auc_by_side.get(0), auc_by_side.get(1))
