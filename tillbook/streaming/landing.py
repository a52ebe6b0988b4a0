"""Registry and runner for live views that consume raw tables from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.raw import raw_path
from tillbook.streaming.calls import CallMetrics
from tillbook.streaming.intake import LiveSilverLines, RejectMonitor
from tillbook.streaming.orders import (
    ChurnAlerts,
    CustomerValue,
    HourlySales,
    OrderTotals,
)
from tillbook.streaming.views import LiveView, read_file_stream

VIEWS: dict[str, type[LiveView]] = {
    "silver-lines": LiveSilverLines,
    "reject-rates": RejectMonitor,
    "hourly-sales": HourlySales,
    "order-totals": OrderTotals,
    "customer-value": CustomerValue,
    "churn-alerts": ChurnAlerts,
    "call-metrics": CallMetrics,
}


def run_streaming_view(
    spark: SparkSession,
    view_name: str,
    raw_root: str,
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Update the view stored in ``folder`` from the files under ``raw_root`` and return its contents.

    With a ``trigger_interval`` such as ``"1 minute"``, keep processing new files until the stream is stopped.
    """
    view = VIEWS[view_name].over(spark, raw_root, folder)
    streams = [
        read_file_stream(spark, raw_path(raw_root, schema), schema)
        for schema in view.follows
    ]
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    view.start(*streams, **trigger_options).awaitTermination()
    return view.read()
