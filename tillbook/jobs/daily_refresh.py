"""Daily refresh from raw exports to registered gold tables. Interrupted runs can be resumed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.cleansing import raw_to_silver
from tillbook.jobs.deliveries import abandon_stopped_merge
from tillbook.jobs.modelling import get_last_order_date, register_gold, silver_to_gold
from tillbook.jobs.warehouse import Warehouse
from tillbook.plans.silver import ALL_RULES
from tillbook.plans.snapshot import DEFAULT_SETTINGS, SnapshotSettings
from tillbook.sources import files
from tillbook.sources.catalog import run_sql
from tillbook.sources.journal import Journal
from tillbook.sources.scratch import materialize

SUMMARY_SQL = """
    WITH latest AS (SELECT * FROM fact_customer_daily WHERE snapshot_date = :as_of)
    SELECT max(order_date) AS as_of_date,
           count(*) AS order_count,
           CAST(coalesce(sum(CAST(net_revenue AS decimal(28,2))), 0) AS double) AS net_revenue,
           (SELECT count(*) FROM dim_customer) AS customer_count,
           (SELECT count(*) FROM dim_restaurant) AS restaurant_count,
           (SELECT count_if(rfm_segment = 'VIP') FROM latest) AS vip_customers,
           (SELECT count_if(churn_risk) FROM latest) AS at_risk_customers
    FROM fact_order"""


def _resume_or_start_run(
    spark: SparkSession, raw_path: str, warehouse: Warehouse, settings: SnapshotSettings
) -> Journal:
    """Return the interrupted run's journal if its exports, output paths and settings match, otherwise a new one."""
    inputs = {
        "exports": files.fingerprint(
            spark, [files.join_path(raw_path, rules.name) for rules in ALL_RULES]
        ),
        "outputs": [
            files.join_path(path)
            for path in (warehouse.silver, warehouse.quarantine, warehouse.gold)
        ],
        "settings": asdict(settings),
    }
    pending_journals = Journal.due(
        spark, files.join_path(warehouse.journals, "daily_refresh")
    )
    return next(
        journal
        for journal in pending_journals[-2:]
        if journal.once("inputs", lambda: inputs) == inputs
    )


def daily_refresh(
    spark: SparkSession,
    raw_path: str,
    warehouse: Warehouse,
    settings: SnapshotSettings = DEFAULT_SETTINGS,
    before_step: Callable[[str], None] = lambda name: None,
) -> DataFrame:
    """Build silver and gold, register the gold tables, and return a one-row summary queried through the catalog.

    A table is marked complete only after it is written, and a restart skips only completed tables.
    ``before_step`` is called with each output's name before it is written; if it raises, the run aborts.
    """
    journal = _resume_or_start_run(spark, raw_path, warehouse, settings)
    abandon_stopped_merge(spark, warehouse)

    def run_step_once(name: str, action: Callable[[], Any]) -> Any:
        if not journal.is_done(name):
            before_step(name)
        return journal.once(name, action)

    raw_to_silver(
        spark, raw_path, warehouse.silver, warehouse.quarantine, run_step_once
    )
    silver_to_gold(
        spark, warehouse.silver, warehouse.gold, settings, run_step_once, journal
    )
    # Always register: it is cheap, and the catalog may not have persisted since the interrupted run.
    register_gold(spark, warehouse.gold, warehouse.database)
    journal.finish()
    as_of = get_last_order_date(spark, warehouse.database)
    return materialize(run_sql(spark, SUMMARY_SQL, warehouse.database, as_of=as_of))
