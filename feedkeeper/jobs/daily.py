"""End-to-end runs: one ready day, and a backfill over a date range."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper import storage, tables
from feedkeeper.functions.scalars import to_date
from feedkeeper.jobs.marts import new_lake
from feedkeeper.jobs.silver import V2_START
from feedkeeper.parallel import run_all
from feedkeeper.plans import marts as m
from feedkeeper.plans import silver as sv
from feedkeeper.plans.lake import Lake, midnight
from feedkeeper.plans.missed import publish_missed
from feedkeeper.sources import bronze

METRIC_COLUMNS = ["input_rows", "valid_rows_before_deduplication", "published_rows", "duplicate_rows", "quarantined_rows"]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("ready", T.BooleanType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("published_rows", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
        T.StructField("reconciled", T.BooleanType()),
    ]
)


def daily_refresh(spark: SparkSession, root: str, day=date(2026, 4, 10)) -> DataFrame:
    """Run landing day ``day`` end to end and report its batch counts per dataset.

    The lake first holds every batch of earlier days, and the marts as built
    after them. When the day carries a ready marker, its batch is upserted into the
    five silver tables, the three marts are refreshed incrementally at the day's
    as-of instant, and the reports of freshness and data tests are stored
    in the lake. An unready day writes nothing.
    """
    d = to_date(day)
    if not bronze.is_ready(tables.read_table(spark, root, "ready_markers"), d):
        return spark.createDataFrame([(ds, False, 0, 0, 0, 0, 0, False) for ds in tables.DATASETS], DAILY_SCHEMA)
    lake = new_lake(spark, root, f"daily-{d.isoformat()}")
    feeds = {ds: tables.read_feed(spark, root, ds) for ds in tables.DATASETS}
    lake.publish({ds: feed.filter(F.col("bronze_date") < F.lit(d)) for ds, feed in feeds.items()})
    lake.build_marts(midnight(d))
    rows = []
    for ds, metrics in lake.run_day(feeds, d).items():
        counts = [metrics[0][name] for name in METRIC_COLUMNS] if metrics else [0] * len(METRIC_COLUMNS)
        rows.append((ds, True, *counts, True))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def _ready_days(spark: SparkSession, root: str) -> list[date]:
    markers = tables.read_table(spark, root, "ready_markers").filter("manifest_date is not null")
    return sorted(r[0] for r in markers.select("manifest_date").distinct().collect())


def _split_by_day(feeds: dict[str, DataFrame], days: list[date]) -> dict[str, DataFrame]:
    return dict(zip(feeds, run_all([lambda feed=feed: bronze.split_by_day(feed, days) for feed in feeds.values()])))


def mart_schema_change(spark: SparkSession, root: str, start=date(2026, 4, 27), switch_day=V2_START) -> DataFrame:
    """The stored fulfillment mart after its model changed between the history load and the daily runs.

    Orders follow their second contract from landing day ``switch_day`` on, which brings their sales channel. From
    ``start`` on the model gives that channel, and no longer the promised date.
    """
    first, name = to_date(start), "fct_order_fulfillment"
    ready, feeds = _ready_days(spark, root), {ds: tables.read_feed(spark, root, ds) for ds in m.ORDER_FEEDS}
    lake = new_lake(spark, root, "lake")
    newer = replace(lake, contracts=lake.contracts | {"orders": tables.contract(spark, root, "orders:v2")})

    def landed(days: list[date], feeds: dict[str, DataFrame] = feeds) -> dict[str, DataFrame]:
        return {ds: feed.filter(F.col("bronze_date").isin(days)) for ds, feed in feeds.items()}

    lake.publish(landed([d for d in ready if d < min(first, to_date(switch_day))]))
    newer.publish(landed([d for d in ready if to_date(switch_day) <= d < first]))
    newer.build_mart(name, midnight(first))
    changed = replace(newer, order_columns=("sales_channel",), retired=("promised_date",))
    later = [d for d in ready if d >= first]
    daily = _split_by_day(feeds, later)
    for day in later:
        changed.publish(landed([day], daily))
        changed.refresh_mart(name, midnight(day + timedelta(days=1)))
    return changed.mart(name)


def _history_then_days(spark: SparkSession, root: str, start) -> tuple[Lake, date]:
    """A lake loaded with the ready days before ``start``, then run for each later ready day; and the last such day."""
    first, ready = to_date(start), _ready_days(spark, root)
    lake = new_lake(spark, root, "lake")
    feeds = {ds: tables.read_feed(spark, root, ds) for ds in tables.DATASETS}
    history = F.col("bronze_date").isin([d for d in ready if d < first])
    lake.publish({ds: feed.filter(history) for ds, feed in feeds.items()})
    lake.build_marts(midnight(first))
    later = [d for d in ready if d >= first]
    landed = _split_by_day(feeds, later)
    for day in later:
        lake.run_day(landed, day)
    return lake, later[-1] if later else first


def load_history_then_daily(spark: SparkSession, root: str, start=date(2026, 4, 27)) -> DataFrame:
    """The stored sales mart after loading history and running every ready day from ``start`` on."""
    lake, _ = _history_then_days(spark, root, start)
    return lake.mart("fct_daily_sales")


def repair_late_sales(spark: SparkSession, root: str, start=date(2026, 4, 27)) -> DataFrame:
    """Sales groups that late deliveries outdated in the stored mart, which are then rebuilt."""
    lake, last = _history_then_days(spark, root, start)
    path = f"{lake.base}/repairs/{last.isoformat()}"
    found = lake.outdated_sales()
    found.write.parquet(path)
    report = spark.read.schema(found.schema).parquet(path)
    lake.repair_sales(report, midnight(last + timedelta(days=1)))
    return report


def backfill_missed_days(
    spark: SparkSession, root: str, built=date(2026, 5, 11), repaired=date(2026, 5, 12)
) -> DataFrame:
    """The stored stock mart after the days that never got a ready marker were published late.

    The lake first holds all other days, with marts built at ``built``. The feeds without data for a missed day,
    and the data tests' violations, are stored beside the marts.
    """
    ready = _ready_days(spark, root)
    lake = new_lake(spark, root, "lake")
    feeds = {ds: tables.read_feed(spark, root, ds) for ds in tables.DATASETS}
    landed = reduce(DataFrame.unionByName, [feed.select("bronze_date").distinct() for feed in feeds.values()])
    missed = sorted({r[0] for r in landed.distinct().collect()} - set(ready))
    lake.publish({ds: feed.filter(~F.col("bronze_date").isin(missed)) for ds, feed in feeds.items()})
    lake.build_marts(midnight(to_date(built)))
    absent = publish_missed(lake, feeds, missed, midnight(to_date(repaired)))
    reports = lake.check(midnight(to_date(repaired)))
    reports["absent_feeds"] = spark.createDataFrame(absent, "dataset string, day date")
    run_all([lambda n=n, r=r: r.write.parquet(f"{lake.base}/checks/missed/{n}") for n, r in reports.items()])
    return lake.mart("fct_inventory_position")


def rollback_lake(spark: SparkSession, root: str, start=date(2026, 4, 27), day=date(2026, 4, 28)) -> DataFrame:
    """The stored sales mart after rolling the lake back to the state that the run of landing day ``day`` left."""
    lake, _ = _history_then_days(spark, root, start)
    lake.roll_back(to_date(day))
    return lake.mart("fct_daily_sales")


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("published_rows", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
    ]
)


def backfill_range(spark: SparkSession, root: str, start=date(2026, 4, 1), end=date(2026, 5, 10)) -> DataFrame:
    """Reprocess landing days ``start`` .. ``end`` into silver; report each dataset and day.

    The days are applied as one multi-batch upsert, which gives the same silver
    table as running them one by one in date order. Every day must reconcile or
    nothing is written. The report compares each day's input with the ready
    markers' expected counts and flags missing bronze partitions.
    """
    s, e = to_date(start), to_date(end)
    base = storage.new_run_dir(spark, f"backfill-{s.isoformat()}-{e.isoformat()}")
    registry = tables.contracts(spark, root)
    def backfill(ds: str):
        feed = tables.read_feed(spark, root, ds).filter(F.col("bronze_date").between(F.lit(s), F.lit(e)))
        return lambda: sv.publish(spark, feed, registry[f"{ds}:v1"], f"{base}/silver/{ds}", f"{base}/quarantine/{ds}")

    rows = []
    for ds, metrics in zip(tables.DATASETS, run_all([backfill(ds) for ds in tables.DATASETS])):
        for r in metrics:
            rows.append((ds, r["bronze_date"], r["input_rows"], r["published_rows"], r["duplicate_rows"], r["quarantined_rows"]))
    counts = spark.createDataFrame(rows, BACKFILL_SCHEMA)

    calendar = spark.createDataFrame([(ds,) for ds in tables.DATASETS], "dataset string").select(
        "dataset", F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    markers = tables.read_table(spark, root, "ready_markers").distinct()
    expected = markers.groupBy("dataset", F.col("manifest_date").alias("day")).agg(
        F.sum("expected_rows").cast("bigint").alias("expected_rows")
    )
    report = calendar.join(counts, ["dataset", "day"], "left").join(expected, ["dataset", "day"], "left")
    return report.select(
        "dataset",
        "day",
        F.col("input_rows").isNotNull().alias("bronze_present"),
        "expected_rows",
        F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce("published_rows", F.lit(0)).cast("bigint").alias("published_rows"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
        F.coalesce(F.coalesce("input_rows", F.lit(0)) == F.col("expected_rows"), F.lit(False)).alias("matches_manifest"),
    )
