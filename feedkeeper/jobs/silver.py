"""Silver jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds the bronze feed tables and the two contract tables. Tables a
job writes (silver, quarantine, marts) go to a fresh folder under the
session's shared work folder (``spark.checkpoint.dir``); the returned
DataFrame reads the result back from there.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper import storage, tables
from feedkeeper.contracts import FeedContract
from feedkeeper.functions.scalars import to_date
from feedkeeper.operators.quality import IMPACT, change_impact
from feedkeeper.parallel import run_all
from feedkeeper.plans import silver as sv
from feedkeeper.plans.replay import replay
from feedkeeper.plans.withdraw import withdraw_day
from feedkeeper.sources import bronze, json_scan


@dataclass(frozen=True)
class SilverRun:
    silver_path: str
    quarantine_path: str
    contract: FeedContract
    metrics: list

    def silver(self, spark: SparkSession) -> DataFrame:
        return sv.read_silver(spark, self.silver_path, self.contract)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return sv.read_quarantine(spark, self.quarantine_path, self.contract)


def run_dataset(
    spark: SparkSession,
    root: str,
    dataset: str,
    contract_key: str | None = None,
    deliveries: DataFrame | None = None,
    workdir: str | None = None,
) -> SilverRun:
    """Publish every bronze batch of one dataset into a new silver table."""
    contract = tables.contract(spark, root, contract_key or f"{dataset}:v1")
    feed = deliveries if deliveries is not None else tables.read_feed(spark, root, dataset)
    base = workdir or storage.new_run_dir(spark, f"silver-{dataset}")
    run = SilverRun(f"{base}/silver/{dataset}", f"{base}/quarantine/{dataset}", contract, [])
    metrics = sv.publish(spark, feed, contract, run.silver_path, run.quarantine_path)
    report_metrics(spark, metrics, f"{base}/metrics/{dataset}")
    return SilverRun(run.silver_path, run.quarantine_path, contract, metrics)


def report_metrics(spark: SparkSession, metrics: list, path: str) -> None:
    """Store the run's metrics, one JSON line per batch, replacing a rerun's lines."""
    if metrics:
        sv.metrics_frame(spark, metrics).coalesce(1).write.mode("overwrite").json(path)


def orders_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Orders feed to silver under orders:v1; returns the silver table."""
    return run_dataset(spark, root, "orders").silver(spark)


def payments_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Payments feed to silver under payments:v1; returns the silver table."""
    return run_dataset(spark, root, "payments").silver(spark)


def movements_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stock movements feed to silver under inventory_movements:v1."""
    return run_dataset(spark, root, "inventory_movements").silver(spark)


def shipments_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Shipments feed to silver under shipments:v1."""
    return run_dataset(spark, root, "shipments").silver(spark)


def returns_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Returns feed to silver under returns:v1."""
    return run_dataset(spark, root, "returns").silver(spark)


def json_orders_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Orders job on raw JSON landing lines: parse with the contract schema, then publish.

    Lines are parsed permissively (see ``sources.json_scan``); a line that is
    not JSON becomes an all-null row, which the rules quarantine with one
    ``:required`` error per required field. Raw text never reaches quarantine.
    """
    contract = tables.contract(spark, root, "orders:v1")
    lines = tables.read_table(spark, root, "bronze_lines").filter(F.col("dataset") == "orders")
    parsed = json_scan.parse_lines(lines, contract, keep=("bronze_date",))
    return run_dataset(spark, root, "orders", deliveries=parsed).silver(spark)


def silver_path_overwrite(spark: SparkSession, root: str, day=date(2026, 4, 20)) -> DataFrame:
    """Orders batch of one landing day with the path sink: the folder is replaced.

    The folder first holds the full multi-day silver table; the one-day batch
    then overwrites all of it, so only that batch's rows remain.
    """
    contract = tables.contract(spark, root, "orders:v1")
    feed = tables.read_feed(spark, root, "orders")
    base = storage.new_run_dir(spark, "silver-overwrite")
    silver_path, quarantine_path = f"{base}/silver/orders", f"{base}/quarantine/orders"
    sv.publish(spark, feed, contract, silver_path, quarantine_path)
    one_day = feed.filter(F.col("bronze_date") == F.lit(to_date(day)))
    sv.publish(spark, one_day, contract, silver_path, quarantine_path, sink="overwrite")
    return sv.read_silver(spark, silver_path, contract)


def rerun_batch_idempotent(spark: SparkSession, root: str, day=date(2026, 4, 20)) -> DataFrame:
    """Run all orders batches, then retry one day's batch; returns the quarantine table.

    Quarantine rows are replaced per batch, and the upsert sequence includes the
    batch's as-of instant, so the retry leaves both tables as one clean run left them.
    """
    run = run_dataset(spark, root, "orders")
    feed = tables.read_feed(spark, root, "orders")
    retry = feed.filter(F.col("bronze_date") == F.lit(to_date(day)))
    sv.publish(spark, retry, run.contract, run.silver_path, run.quarantine_path)
    return run.quarantine(spark).select(*run.contract.silver_columns(), "dq_errors", "dq_status")


V2_START = date(2026, 4, 15)


def append_new_columns(spark: SparkSession, root: str, switch_day=V2_START) -> DataFrame:
    """Orders batches before ``switch_day`` under orders:v1, the rest under orders:v2.

    The v2 batches add ``sales_channel`` to the existing silver table: files
    written under v1 read it as null, and only partitions the v2 upsert touches
    are rewritten.
    """
    registry = tables.contracts(spark, root)
    v1, v2 = registry["orders:v1"], registry["orders:v2"]
    feed = tables.read_feed(spark, root, "orders")
    base = storage.new_run_dir(spark, "silver-evolve")
    silver_path, quarantine_path = f"{base}/silver/orders", f"{base}/quarantine/orders"
    cut = F.lit(to_date(switch_day))
    sv.publish(spark, feed.filter(F.col("bronze_date") < cut), v1, silver_path, quarantine_path)
    sv.publish(
        spark,
        feed.filter(F.col("bronze_date") >= cut),
        v2,
        silver_path,
        quarantine_path,
        silver_schema=evolved_schema(v1, v2),
    )
    return spark.read.schema(evolved_schema(v1, v2)).parquet(silver_path).select(
        *[f.name for f in evolved_schema(v1, v2).fields]
    )


def evolved_schema(old: FeedContract, new: FeedContract):
    """Old silver layout with the new contract's added published fields appended."""
    from pyspark.sql import types as T

    fields = list(old.silver_schema().fields)
    present = {f.name for f in fields}
    for f in new.published_fields:
        if f.name not in present:
            fields.append(T.StructField(f.name, f.spark_type, True))
    return T.StructType(fields)


def migrate_silver_schema(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite silver orders into the orders:v2 layout without changing any value."""
    from feedkeeper.operators.schema import migrate_rows

    from feedkeeper.operators.merge import write_partitioned

    registry = tables.contracts(spark, root)
    run = run_dataset(spark, root, "orders")
    migrated = migrate_rows(run.silver(spark), registry["orders:v1"], registry["orders:v2"])
    staged = storage.new_run_dir(spark, "silver-migrate-stage")
    write_partitioned(migrated, staged, ["event_date"])
    write_partitioned(spark.read.schema(migrated.schema).parquet(staged), run.silver_path, ["event_date"])
    storage.remove_own(spark, staged)
    return spark.read.schema(migrated.schema).parquet(run.silver_path).select(*migrated.columns)


REPLAY_AS_OF = "2026-05-12T00:00:00+00:00"


def replay_quarantine(spark: SparkSession, root: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Replay quarantined stock movements from bronze under inventory_movements:v2."""
    registry = tables.contracts(spark, root)
    run = run_dataset(spark, root, "inventory_movements")
    replay(
        spark,
        tables.read_feed(spark, root, "inventory_movements"),
        run.silver_path,
        run.quarantine_path,
        old=registry["inventory_movements:v1"],
        new=registry["inventory_movements:v2"],
        as_of=as_of,
    )
    return sv.read_silver(spark, run.silver_path, registry["inventory_movements:v2"])


def withdraw_batch(spark: SparkSession, root: str, day=date(2026, 4, 20)) -> DataFrame:
    """Silver orders after all batches, with landing day ``day`` withdrawn."""
    run = run_dataset(spark, root, "orders")
    withdraw_day(spark, tables.read_feed(spark, root, "orders"), run.silver_path, run.quarantine_path, run.contract, to_date(day))
    return run.silver(spark)


# The amount or quantity that each feed is about.
MEASURES = {"orders": "gross_amount", "payments": "amount", "inventory_movements": "quantity_delta", "returns": "refund_amount"}


def json_files_to_silver(spark: SparkSession, root: str, files: str) -> DataFrame:
    """The five feeds from JSON files under ``files`` (see ``sources.bronze.landed_files``) to silver; returns what each table holds.

    ``root`` has the contracts. Every landing day of a dataset is a batch. Quarantined rows name the file they came from,
    never their text.
    """
    base, registry = storage.new_run_dir(spark, "silver-files"), tables.contracts(spark, root)
    origin = ("bronze_date", "source_file")

    def publish(dataset: str) -> DataFrame:
        contract = registry[f"{dataset}:v1"]
        rows = json_scan.parse_lines(bronze.landed_files(spark, files, dataset), contract, keep=origin)
        silver_path = f"{base}/silver/{dataset}"
        metrics = sv.publish(spark, rows, contract, silver_path, f"{base}/quarantine/{dataset}", trace=origin)
        report_metrics(spark, metrics, f"{base}/metrics/{dataset}")
        measure = F.col(MEASURES[dataset]) if dataset in MEASURES else F.lit(None)
        return sv.read_silver(spark, silver_path, contract).select(
            F.lit(dataset).alias("dataset"),
            F.col(contract.event_id_field).alias("event_id"),
            F.col(contract.event_time_field).alias("event_time"),
            "ingested_at",
            F.col(contract.business_keys[0]).alias("business_key"),
            measure.cast("decimal(38,2)").alias("measure"),
            "event_date",
            "source_system",
            "contract_version",
            "processed_at",
        )

    return reduce(DataFrame.unionByName, run_all([lambda d=d: publish(d) for d in tables.DATASETS]))


def _versions(registry: dict[str, FeedContract]) -> dict[str, list[FeedContract]]:
    """Every dataset's contracts, the oldest first."""
    return {d: sorted((c for c in registry.values() if c.dataset == d), key=lambda c: c.version) for d in tables.DATASETS}


def contract_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each newer contract version would change about all landed deliveries; nothing is written."""
    reports = [
        change_impact(tables.read_feed(spark, root, dataset), old, new)
        for dataset, versions in _versions(tables.contracts(spark, root)).items()
        for old, new in pairwise(versions)
    ]
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame([], IMPACT)


def quarantine_backlog_after_replay(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day, what stays quarantined of events that not even a replay under the newest contract brings to silver."""

    def left_behind(dataset: str, versions: list[FeedContract]) -> DataFrame:
        run, newest = run_dataset(spark, root, dataset), versions[-1]
        if newest.version > 1:
            feed = tables.read_feed(spark, root, dataset)
            replay(spark, feed, run.silver_path, run.quarantine_path, old=run.contract, new=newest, as_of=REPLAY_AS_OF)
        key = newest.event_id_field
        published = sv.read_silver(spark, run.silver_path, newest).select(key)
        rows = sv.read_quarantine(spark, run.quarantine_path, newest).join(published, key, "left_anti")
        return rows.groupBy(F.lit(dataset).alias("dataset"), F.col("batch_id").cast("date").alias("bronze_date")).agg(
            F.count("*").alias("backlog_rows"), F.count_distinct(key).alias("backlog_events")
        )

    datasets = _versions(tables.contracts(spark, root)).items()
    return reduce(DataFrame.unionByName, run_all([lambda d=d, v=v: left_behind(d, v) for d, v in datasets]))


__all__ = [
    "contract_change_impact",
    "json_files_to_silver",
    "quarantine_backlog_after_replay",
    "withdraw_batch",
    "SilverRun",
    "append_new_columns",
    "json_orders_to_silver",
    "migrate_silver_schema",
    "movements_to_silver",
    "orders_to_silver",
    "payments_to_silver",
    "replay_quarantine",
    "rerun_batch_idempotent",
    "returns_to_silver",
    "run_dataset",
    "shipments_to_silver",
    "silver_path_overwrite",
]


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Orders upserted into silver one landing week at a time, in date order.

    Each week is a separate run of the partition-rewriting upsert against the
    table the previous weeks left, with every landing day still its own batch.
    The result equals the one-pass table of ``orders_to_silver``.
    """
    contract = tables.contract(spark, root, "orders:v1")
    feed = tables.read_feed(spark, root, "orders")
    base = storage.new_run_dir(spark, "silver-weekly")
    silver_path, quarantine_path = f"{base}/silver/orders", f"{base}/quarantine/orders"
    week = F.floor(F.unix_date(F.col("bronze_date")) / F.lit(7))
    weeks = sorted(r[0] for r in feed.select(week.alias("w")).distinct().collect() if r[0] is not None)
    for w in weeks:
        sv.publish(spark, feed.filter(week == F.lit(w)), contract, silver_path, quarantine_path)
    return sv.read_silver(spark, silver_path, contract)
