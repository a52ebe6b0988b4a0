"""Tests for the cleansing, modelling and catalog jobs, and the daily refresh that orchestrates them."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import export_csv
from tests.rows import list_data_files, values
from tillbook import schemas
from tillbook.jobs.daily_refresh import daily_refresh
from tillbook.jobs.queries import gold_catalog_job
from tillbook.jobs.warehouse import Warehouse

DATASET_DEFINITIONS = {
    "segmentation": {
        "headlines": "segmentation_kpis",
        "sizes": "segment_and_tier_counts",
        "frequency_spend_points": "latest_customer_segments",
        "customers": "latest_customer_segments",
    },
    "churn": {
        "headlines": "churn_kpis",
        "recency_histogram": "recency_histogram",
        "recency_spend_points": "latest_customer_churn",
        "customers": "latest_customer_churn",
        "reengagement": "reengagement_list",
    },
    "sales": {
        "detail": "sales_trends_agg",
        "monthly": "monthly_revenue",
        "categories": "category_revenue",
        "daily": "daily_revenue",
        "holiday_points": "holiday_revenue",
        "weekends": "weekend_revenue",
    },
    "loyalty": {"comparison": "loyalty_comparison"},
    "locations": {
        "ranking": "location_ranking",
        "volume_size_points": "location_ranking",
    },
    "discounts": {
        "headlines": "discount_kpis",
        "gross_and_net": "discount_revenue_long",
        "comparison": "discount_comparison",
    },
}


@pytest.fixture(scope="module")
def exports(awkward_weeks, tmp_path_factory) -> str:
    return export_csv(awkward_weeks, tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def refreshed(spark, exports) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    daily_refresh(spark, exports, warehouse)
    return warehouse


def run_interrupted_refresh(
    spark, raw_dir: str, warehouse: Warehouse, fail_before_step: str
) -> None:
    def inject_failure(step: str) -> None:
        if step == fail_before_step:
            raise RuntimeError("planned stop")

    with pytest.raises(RuntimeError, match="planned stop"):
        daily_refresh(spark, raw_dir, warehouse, before_step=inject_failure)


@pytest.mark.parametrize("table", schemas.GOLD_TABLES, ids=lambda table: table.name)
def test_gold_files_match_registered_schema_and_exclude_card_numbers(
    spark, refreshed, table
):
    table_dir = Path(refreshed.gold, table.name)
    first_file = Path(min(list_data_files(table_dir)))
    assert dict(spark.read.parquet(str(table_dir)).dtypes) == table.types
    assert first_file.parent.name.partition("=")[0] == (table.partition_column or "")
    assert "printed_card_number" not in pq.read_schema(table_dir / first_file).names
