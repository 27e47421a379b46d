"""Taking a new source into the lake by its contract alone, before anything depends on it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper import storage
from feedkeeper.contracts import FeedContract
from feedkeeper.functions.scalars import instant, to_utc_datetime
from feedkeeper.operators import merge
from feedkeeper.operators.quality import valid_predicate
from feedkeeper.plans import silver as sv


def _totals(rows: DataFrame, contract: FeedContract, measure: str, side: str) -> DataFrame:
    return rows.agg(
        F.count("*").alias("rows"),
        F.count_distinct(contract.event_id_field).alias("event_ids"),
        F.sum(measure).cast("decimal(38,2)").alias("total"),
    ).select(F.lit(side).alias("side"), "*")


def shadow_load(spark: SparkSession, deliveries: DataFrame, contract: FeedContract, base: str, measure: str, as_of) -> DataFrame:
    """Load ``deliveries`` as one batch into the source's own silver and quarantine tables under ``base``.

    The silver table is created from the contract if it is absent. Nothing is written unless the counts reconcile;
    loading the same deliveries again changes nothing. Returns totals to compare before the source is activated: rows, event
    ids and the sum of ``measure``, of all deliveries (``source``), of valid ones (``valid``) and of silver (``loaded``).
    """
    silver_path, quarantine_path = f"{base}/silver/{contract.dataset}", f"{base}/quarantine/{contract.dataset}"
    if not storage.has_data_files(spark, silver_path):
        empty = spark.createDataFrame([], contract.silver_schema())
        merge.write_partitioned(empty, silver_path, list(contract.partition_by))
    landed = to_utc_datetime(as_of).date() - timedelta(days=1)
    batch = deliveries.withColumn("bronze_date", F.lit(landed))
    sv.publish(spark, batch, contract, silver_path, quarantine_path, processed_at=instant(as_of))
    sides = {
        "source": deliveries,
        "valid": deliveries.filter(valid_predicate(contract)),
        "loaded": sv.read_silver(spark, silver_path, contract),
    }
    source, valid, loaded = (_totals(rows, contract, measure, side) for side, rows in sides.items())
    return source.unionByName(valid).unionByName(loaded)
