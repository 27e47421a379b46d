"""Bronze: landing raw lines and reading landed days.

Bronze is append-only and partitioned by dataset, landing date and hour, so
a day's scan is a partition filter and never touches other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper import storage
from feedkeeper.functions.scalars import to_date
from feedkeeper.operators import merge
from feedkeeper.sources.json_scan import _trimmed, top_level_event_id

LANDED_COLUMNS = (
    "record_id",
    "dataset",
    "bronze_date",
    "bronze_hour",
    "source_file",
    "line_no",
    "arrived_at",
    "event_id",
    "payload",
)
BRONZE_PARTITIONS = ("dataset", "bronze_date", "bronze_hour")

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("bronze_date", T.DateType()),
        T.StructField("bronze_hour", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def landing_rows(lines: DataFrame) -> DataFrame:
    """Raw lines as bronze stores them: non-blank payloads, byte for byte, plus the event id."""
    return lines.filter(_trimmed(F.col("payload")) != "").select(
        "record_id",
        "dataset",
        "bronze_date",
        "bronze_hour",
        "source_file",
        "line_no",
        "arrived_at",
        top_level_event_id(F.col("payload")).alias("event_id"),
        "payload",
    )


def land_bronze(spark: SparkSession, lines: DataFrame, bronze_root: str) -> DataFrame:
    """Append lines to bronze, skipping record ids already landed in their partitions.

    Only the partitions of the incoming lines are consulted for landed ids, so a
    rerun lands nothing twice and old days are never read or rewritten.
    """
    rows = landing_rows(lines)
    if storage.has_data_files(spark, bronze_root):
        # The incoming partitions are at most datasets x days x 24 hours; as
        # literal filters they prune the landed table to exactly those folders.
        parts = rows.select("dataset", "bronze_date", "bronze_hour").distinct().collect()
        landed = read_landed(spark, bronze_root).filter(
            F.col("dataset").isin(*{p[0] for p in parts})
            & F.col("bronze_date").isin(*{p[1] for p in parts})
            & F.col("bronze_hour").isin(*{p[2] for p in parts})
        )
        rows = rows.join(landed.select("record_id"), "record_id", "left_anti")
    (
        rows.select(*LANDED_COLUMNS)
        .hint("rebalance", *BRONZE_PARTITIONS)
        .write.mode("append")
        .partitionBy(*BRONZE_PARTITIONS)
        .parquet(bronze_root)
    )
    return read_landed(spark, bronze_root)


def read_landed(spark: SparkSession, bronze_root: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(bronze_root).select(*LANDED_COLUMNS)


def scan_partition(bronze: DataFrame, day, date_col: str = "bronze_date") -> DataFrame:
    """Rows landed on one day, across all its hours (a partition filter)."""
    return bronze.filter(F.col(date_col) == F.lit(to_date(day)))


# Broadcast the ready-day set only up to this many days (over a century of days).
MAX_BROADCAST_DAYS = 50_000


def small_side(frame: DataFrame, max_rows: int = MAX_BROADCAST_DAYS) -> DataFrame:
    """``frame`` marked for broadcast when its row count is at most ``max_rows``.

    Beyond the limit the frame is returned as it is and Spark plans a shuffle
    join instead, so a broadcast never grows with the data unchecked.
    """
    return F.broadcast(frame) if frame.limit(max_rows + 1).count() <= max_rows else frame


def ready_days(markers: DataFrame) -> DataFrame:
    """Landing days that carry a ready marker (any dataset)."""
    return markers.select(F.col("manifest_date").alias("bronze_date")).filter(F.col("bronze_date").isNotNull()).distinct()


def scan_ready(bronze: DataFrame, markers: DataFrame, date_col: str = "bronze_date") -> DataFrame:
    """Only rows of ready landing days.

    The ready set has one row per day; after a size check it is broadcast, and
    on a partitioned bronze table Spark then prunes unready days at the scan.
    """
    ready = ready_days(markers).withColumnRenamed("bronze_date", date_col)
    return bronze.join(small_side(ready), date_col, "left_semi").select(*bronze.columns)


def split_by_day(deliveries: DataFrame, days: list) -> DataFrame:
    """The deliveries of some landing days, stored apart by day: reading one of them touches no other.

    For runs that take in day after day, which would otherwise each scan the whole feed.
    """
    spark, path = deliveries.sparkSession, storage.new_run_dir(deliveries.sparkSession, "landed")
    merge.write_partitioned(deliveries.filter(F.col("bronze_date").isin(days)), path, ["bronze_date"])
    return spark.read.schema(deliveries.schema).parquet(path).select(*deliveries.columns)


def is_ready(markers: DataFrame, day) -> bool:
    return markers.filter(F.col("manifest_date") == F.lit(to_date(day))).limit(1).count() > 0


LANDED_FILES = "value string, dataset string, bronze_date date, bronze_hour int"


def landed_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Lines of the text files that a dataset's producer landed, as ``payload``.

    Files lie in ``path/dataset=<name>/bronze_date=<day>/bronze_hour=<hour>``; only the dataset's folders are
    read. ``source_file`` is the file a line is from.
    """
    lines = spark.read.schema(LANDED_FILES).text(path).filter(F.col("dataset") == dataset)
    return lines.select("bronze_date", "bronze_hour", F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("payload"))
