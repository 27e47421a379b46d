"""Web events, a source that is new to the lake."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper import storage, tables
from feedkeeper.contracts import FeedContract, FieldSpec
from feedkeeper.plans import silver as sv
from feedkeeper.plans.onboarding import shadow_load

LOADED_AT = datetime(2026, 5, 12, tzinfo=timezone.utc)

WEB_EVENTS = FeedContract(
    dataset="web_events",
    version=1,
    source_system="web-events",
    event_id_field="event_id",
    event_time_field="event_time",
    business_keys=("event_id",),
    partition_by=("event_date",),
    fields=(
        FieldSpec("event_id", "long", required=True),
        FieldSpec("event_time", "timestamp", required=True),
        FieldSpec("ingested_at", "timestamp", required=True),
        FieldSpec("event_type", "string", required=True),
        FieldSpec("user_id", "long", pii_action="sha256"),
        FieldSpec("value", "decimal(18,2)"),
        FieldSpec("props", "string", pii_action="drop"),
    ),
).validate()


def web_deliveries(events: DataFrame) -> DataFrame:
    """The tracker's ``events`` under the names and types of ``WEB_EVENTS``.

    It sends no arrival time, so the event's own stands in. Times without a zone are UTC. A value
    that is no number, or has too many digits, becomes null.
    """
    time = F.col("ts")
    if dict(events.dtypes)["ts"] == "timestamp_ntz":
        parts = "year(ts), month(ts), day(ts), hour(ts), minute(ts), extract(second from ts)"
        time = F.expr(f"make_timestamp({parts}, 'UTC')")
    return events.select(
        "event_id",
        time.alias("event_time"),
        time.alias("ingested_at"),
        "event_type",
        "user_id",
        F.col("value").try_cast("decimal(18,2)").alias("value"),
        "props",
    )


def onboard_web_events(spark: SparkSession, root: str, as_of=LOADED_AT) -> DataFrame:
    """The silver table of web events after a trial load, whose totals are stored beside it."""
    base = storage.new_run_dir(spark, "onboarding")
    events = web_deliveries(tables.read_table(spark, root, "events"))
    totals = shadow_load(spark, events, WEB_EVENTS, base, "value", as_of)
    totals.write.mode("overwrite").parquet(f"{base}/totals/{WEB_EVENTS.dataset}")
    return sv.read_silver(spark, f"{base}/silver/{WEB_EVENTS.dataset}", WEB_EVENTS)
