"""The scheduled call log, built from the stored API responses of a booking service.

Each run for an account first lists its event types and then requests the calls of each type. Failed
or malformed responses are skipped without failing the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_date, format_utc
from tillbook.functions.money import rounded_ratio
from tillbook.operators.rows import filter_without_pushdown, summarize
from tillbook.schemas import TableSchema

# The fields read from each element of a response's ``collection``; others are ignored.
EVENT_TYPE = "struct<uri: string>"
CALL = (
    "struct<uri: string, event_type: string, start_time: string, end_time: string, status: string, "
    "location: struct<email: string>>"
)
# Maps each call log column to its source field and the default used when that field is missing or null.
CALL_FIELDS = {
    "event_id": ("uri", ""),
    "event_type": ("event_type", ""),
    "start_time": ("start_time", ""),
    "end_time": ("end_time", ""),
    "status": ("status", "N/A"),
    "invitee_email": ("location.email", "N/A"),
}
IS_COMPLETED = "status = 'completed'"
RUN_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"

CALL_STATUS = TableSchema(
    "call_status",
    "event_id string, organization string, event_type string, start_time string, end_time string, "
    "status string, invitee_email string, first_seen timestamp, last_seen timestamp",
    key=("event_id",),
)
# The stored table also tracks each record's source, so a late-arriving older response cannot overwrite it.
STORED_CALL_STATUS = CALL_STATUS.plus(
    "response_id bigint, position int, seen_on date", partition_column="seen_on"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_responses(responses: DataFrame, element_schema: str) -> DataFrame:
    """Replace ``body`` with its parsed ``collection``, or with a ``problem`` explaining why the response is invalid.

    Spark stops parsing after the first JSON value, so the body is wrapped in an array between two
    random sentinels that it cannot forge. They are the array's first and third elements only if the
    body is exactly one well-formed value.
    """
    sentinel = uuid.uuid4().hex
    document = F.from_json(
        F.concat(
            F.lit(f'{{"parts":[{{"seal":"{sentinel}"}},'),
            "body",
            F.lit(f',{{"seal":"{sentinel}"}}]}}'),
        ),
        f"parts array<struct<seal: string, collection: array<{element_schema}>>>",
        _STRICT_JSON,
    )
    is_well_formed = " AND ".join(
        f"get(document.parts, {index}).seal = '{sentinel}'" for index in (0, 2)
    )
    error_sql = f"""CASE
        WHEN status_code <> 200 THEN concat('status ', status_code)
        WHEN body IS NULL THEN 'no body'
        WHEN ({is_well_formed}) IS NOT TRUE THEN 'malformed body'
        WHEN get(document.parts, 1).collection IS NULL THEN 'no collection' END"""
    return (
        responses.withColumn("document", document)
        .selectExpr("*", f"{error_sql} AS problem")
        .selectExpr(
            "* EXCEPT (body, document)",
            "CASE WHEN problem IS NULL THEN get(document.parts, 1).collection END AS collection",
        )
    )


def parse_listings(responses: DataFrame) -> DataFrame:
    """Parse event type listings into a ``collection`` or ``problem``, and add the run's ``timestamp`` as a string."""
    run_timestamp = format_utc("run_at", RUN_STAMP_FORMAT)
    return _parse_responses(responses, EVENT_TYPE).selectExpr(
        "*", f"{run_timestamp} AS timestamp"
    )


def parse_call_responses(responses: DataFrame) -> DataFrame:
    """Parse scheduled event responses into a ``collection`` or ``problem``."""
    return _parse_responses(responses, CALL)


def event_type_counts(listings: DataFrame) -> DataFrame:
    """Count how many times each run listed each event type."""
    event_types = listings.selectExpr(
        "run_id", "explode(collection.uri) AS event_type", "organization"
    )
    return summarize(
        event_types.filter("event_type IS NOT NULL"),
        event_types.columns,
        times_listed="count(*)",
    )


def listed_types(listings: DataFrame) -> DataFrame:
    """Return one row per run and event type that the run may request."""
    return listings.selectExpr(
        "run_id",
        "organization",
        "timestamp",
        "explode(array_distinct(collection.uri)) AS requested_type",
    )


def extract_calls(responses: DataFrame, event_types: DataFrame) -> DataFrame:
    """Return one row per call in each valid response for a listed event type. Duplicate calls are kept."""
    metadata_cols = "organization", "run_id", "timestamp", "response_id", "fetched_at"
    fields = (
        f"coalesce(call.{path}, '{default}') AS {name}"
        for name, (path, default) in CALL_FIELDS.items()
    )
    return (
        responses.join(event_types, ["run_id", "requested_type"])
        .selectExpr("*", "posexplode_outer(collection) AS (offset, call)")
        .filter("call IS NOT NULL")
        .selectExpr(*metadata_cols, "offset + 1 AS position", *fields)
    )


def with_completion_rate(counts: DataFrame) -> DataFrame:
    """Add the percentage of completed calls, rounded half-even to two decimals, or 0 if there are no calls."""
    rate = rounded_ratio(
        "100 * completed_calls", "total_scheduled_calls", 2, half_even=True
    )
    return counts.selectExpr(
        "*", f"CAST(coalesce({rate}, 0) AS double) AS completed_calls_percentage"
    )


def run_metrics(calls: DataFrame, listings: DataFrame) -> DataFrame:
    """Count scheduled and completed calls per run, including runs that failed or returned no calls."""
    counts = summarize(
        calls, ["run_id"], calls="count(*)", completed=f"count_if({IS_COMPLETED})"
    )
    return with_completion_rate(
        listings.join(counts, "run_id", "left").selectExpr(
            "run_id",
            "timestamp",
            "coalesce(calls, 0) AS total_scheduled_calls",
            "coalesce(completed, 0) AS completed_calls",
        )
    )


def invalid_responses(listings: DataFrame, call_responses: DataFrame) -> DataFrame:
    """Return every failed or malformed response with its ``problem``. Listings have a null ``response_id``."""
    listing_rows = listings.selectExpr(
        "'listing' AS kind", "run_id", "CAST(NULL AS bigint) AS response_id", "problem"
    )
    call_rows = call_responses.selectExpr(
        "'calls' AS kind", "run_id", "response_id", "problem"
    )
    return filter_without_pushdown(
        listing_rows.unionByName(call_rows), "problem IS NOT NULL"
    )


def to_status_records(calls: DataFrame) -> DataFrame:
    """Convert calls with a non-empty ``event_id`` to the ``STORED_CALL_STATUS`` schema."""
    time_exprs = (
        "fetched_at AS first_seen",
        "fetched_at AS last_seen",
        f"{utc_date('fetched_at')} AS seen_on",
    )
    records = calls.filter("event_id <> ''").selectExpr("*", *time_exprs)
    return STORED_CALL_STATUS.conform(records)


def latest_status(records: DataFrame) -> DataFrame:
    """Merge status records into the latest one per call. The merge is commutative, associative and idempotent."""
    order_cols = ["last_seen", "response_id", "position"]
    value_cols = [
        name
        for name in records.columns
        if name not in ("event_id", "first_seen", *order_cols)
    ]
    merged = summarize(
        records,
        ["event_id"],
        first_seen="min(first_seen)",
        latest=f"max(struct({', '.join(order_cols + value_cols)}))",
    )
    return STORED_CALL_STATUS.conform(
        merged.select("event_id", "first_seen", "latest.*")
    )
