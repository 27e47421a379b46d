"""Withdrawing a landing day: silver and quarantine as if nothing had landed on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.contracts import FeedContract
from feedkeeper.functions.scalars import utc_midnight_after
from feedkeeper.plans import marts as m
from feedkeeper.plans import silver as sv


def withdraw_day(
    spark: SparkSession, bronze: DataFrame, silver_path: str, quarantine_path: str, contract: FeedContract, day: date
) -> None:
    """Take the deliveries of landing day ``day`` back out of silver and quarantine; ``bronze`` stays as it is.

    A silver row bears the stamp of the batch it came from, so the day's own rows are known without
    reading any other. Each gives way to what the other days delivered for its event, if anything.
    Only dates that lose or gain a row are rewritten. Doing it again changes nothing, and publishing the
    day again restores what it had given. A date that loses all rows keeps a folder with an empty file.
    """
    key = contract.event_id_field
    silver = sv.read_silver(spark, silver_path, contract)
    withdrawn = silver.filter(F.col("processed_at") == utc_midnight_after(F.lit(day))).select(key)
    others = bronze.filter(~F.col("bronze_date").eqNullSafe(F.lit(day))).join(withdrawn, key, "left_semi")
    restored = sv.valid_winners(others, contract)
    m.refresh_mart(spark, silver_path, restored, [key], withdrawn, contract.partition_by[0])
    sv.write_quarantine(spark.createDataFrame([], sv.quarantine_schema(contract)), quarantine_path, [day.isoformat()])
