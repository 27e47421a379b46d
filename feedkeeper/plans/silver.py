"""Bronze to silver: validate, mask, quarantine, deduplicate, reconcile, upsert.

A batch is the set of deliveries that landed on one ``bronze_date``; its
as-of instant (``processed_at``) is 00:00 UTC of the next day. The upsert
sequence is ``(ingested_at, processed_at)`` compared with ``>=``: a newer or
equal arrival replaces the silver row, an older retry is ignored, a later
batch wins a tie and a rerun of a batch rewrites its own rows unchanged.

Because that rule is a lexicographic maximum, applying the batches one by
one in date order gives the same table as choosing, per event id, the valid
delivery with the greatest ``(ingested_at, processed_at, event_time, other
declared columns)`` over all of them. ``publish`` therefore takes any number
of batches in one pass: one aggregation for the per-batch counts, one shuffle
on the event id for the winners, one write for silver and one for quarantine.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper import storage
from feedkeeper.contracts import FeedContract, FieldSpec, LINEAGE_COLUMNS
from feedkeeper.functions.scalars import utc_midnight_after
from feedkeeper.operators import merge
from feedkeeper.operators.quality import assess, declared_columns, is_valid, lineage, mask, valid_predicate
from feedkeeper.parallel import run_all

METRIC_COLUMNS = (
    "input_rows",
    "valid_rows_before_deduplication",
    "published_rows",
    "duplicate_rows",
    "quarantined_rows",
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("bronze_date", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in METRIC_COLUMNS],
        T.StructField("reconciled", T.BooleanType()),
    ]
)


class ReconciliationError(RuntimeError):
    """A batch whose counts do not add up; nothing was written."""


@dataclass(frozen=True)
class BatchMetrics:
    input_rows: int
    valid_rows_before_deduplication: int
    published_rows: int
    quarantined_rows: int

    @property
    def duplicate_rows(self) -> int:
        return self.valid_rows_before_deduplication - self.published_rows

    @property
    def reconciled(self) -> bool:
        counts = (
            self.input_rows,
            self.valid_rows_before_deduplication,
            self.published_rows,
            self.duplicate_rows,
            self.quarantined_rows,
        )
        return all(c >= 0 for c in counts) and (
            self.input_rows == self.published_rows + self.duplicate_rows + self.quarantined_rows
        )

    def check(self) -> "BatchMetrics":
        if not self.reconciled:
            raise ReconciliationError(f"batch does not reconcile: {self}")
        return self


def batch_as_of(batch_col: str = "bronze_date") -> Column:
    return utc_midnight_after(F.col(batch_col))


def assess_batches(
    deliveries: DataFrame,
    contract: FeedContract,
    processed_at: Column | None = None,
    keep: tuple[str, ...] = ("bronze_date",),
) -> DataFrame:
    """Assess every delivery, stamping each with its batch's as-of instant."""
    stamp = processed_at if processed_at is not None else batch_as_of()
    return assess(deliveries, contract, stamp, keep=keep)


def tie_break_order(contract: FeedContract, fields: list[FieldSpec], after_sequence: tuple[str, ...] = ()) -> list[Column]:
    """Winner order: sequence, batch, landing position, event time, then the others of ``fields``."""
    first = [contract.sequence_field, "processed_at", *after_sequence, contract.event_time_field]
    skip = set(first) | {contract.event_id_field}
    return merge.desc_nulls_last(first + [f.name for f in fields if f.name not in skip])


def winners(
    assessed: DataFrame,
    contract: FeedContract,
    after_sequence: tuple[str, ...] = (),
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One silver row per event id: the latest valid delivery of an assessed frame, and its ``extra`` columns.

    Personal fields are masked there already, so deliveries that differ in nothing else are told apart by their masks.
    """
    order = tie_break_order(contract, contract.published_fields, after_sequence)
    best = merge.latest_per_key(assessed.filter(is_valid()), [contract.event_id_field], order)
    return best.select(*contract.silver_columns(), *extra)


def valid_winners(
    deliveries: DataFrame,
    contract: FeedContract,
    processed_at: Column | None = None,
    keep: tuple[str, ...] = ("bronze_date",),
    after_sequence: tuple[str, ...] = (),
) -> DataFrame:
    """One silver row per event id: the latest valid delivery, chosen on raw values and masked afterwards.

    The rules are one conjunction on raw columns, so Spark evaluates it in the
    scan (and pushes the not-null parts into Parquet), valid rows never
    build an error list, and only published rows are hashed.
    """
    stamp = processed_at if processed_at is not None else batch_as_of()
    valid = deliveries.filter(valid_predicate(contract))
    raw = valid.select(*declared_columns(valid, contract), stamp.cast("timestamp").alias("processed_at"), *keep)
    order = tie_break_order(contract, list(contract.fields), after_sequence)
    best = merge.latest_per_key(raw, [contract.event_id_field], order)
    return best.select(*mask(contract), *lineage(contract, F.col("processed_at")))


def silver_frame(deliveries: DataFrame, contract: FeedContract, processed_at: Column | None = None) -> DataFrame:
    """The silver table that the batches in ``deliveries`` produce, without writing it."""
    return valid_winners(deliveries, contract, processed_at)


def batch_counts(assessed: DataFrame, contract: FeedContract, batch_col: str = "bronze_date") -> DataFrame:
    """Per batch: input rows, valid ones, their distinct event ids, and quarantined ones.

    Valid and quarantined rows are counted by the filters that write them, so a
    row that reaches neither output leaves its batch unreconciled.
    """
    valid = is_valid()
    counts = assessed.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid).alias("valid_rows_before_deduplication"),
        F.count_distinct(F.when(valid, F.col(contract.event_id_field))).alias("published_rows"),
        F.count_if(~valid).alias("quarantined_rows"),
    )
    return counts.select(
        F.lit(contract.dataset).alias("dataset"),
        F.col(batch_col).alias("bronze_date"),
        "input_rows",
        "valid_rows_before_deduplication",
        "published_rows",
        (F.col("valid_rows_before_deduplication") - F.col("published_rows")).alias("duplicate_rows"),
        "quarantined_rows",
    ).withColumn(
        "reconciled",
        (F.col("input_rows") == F.col("published_rows") + F.col("duplicate_rows") + F.col("quarantined_rows"))
        & (F.least(*[F.col(c) for c in METRIC_COLUMNS]) >= 0),
    )


def check_batches(rows: list[Row]) -> None:
    """Raise before any write when one batch does not reconcile."""
    for r in rows:
        BatchMetrics(
            r["input_rows"], r["valid_rows_before_deduplication"], r["published_rows"], r["quarantined_rows"]
        ).check()


def quarantine_rows(assessed: DataFrame, contract: FeedContract, batch_id: Column, trace: tuple[str, ...] = ()) -> DataFrame:
    """Failed deliveries as the quarantine table holds them: masked, with reasons and ``trace`` columns."""
    cols = [f.name for f in contract.published_fields] + list(LINEAGE_COLUMNS) + ["dq_errors", "dq_status", *trace]
    return assessed.filter(~is_valid()).select(*cols, batch_id.cast("string").alias("batch_id"))


def _folder_text(value: str) -> str:
    """``value`` as Spark writes it in a partition folder's name."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def write_quarantine(frame: DataFrame, path: str, batches: Iterable[str] = ()) -> None:
    """Replace the quarantine rows of the batches in ``frame`` and of ``batches``; others stay.

    The table is partitioned by event date and then batch id. Dynamic partition
    overwrite replaces the (event_date, batch_id) folders that the batches
    produce. Folders of ``batches`` that the new rows no longer reach are then
    overwritten with no rows, so a repaired batch leaves nothing behind.
    """
    spark, batches = frame.sparkSession, sorted(set(batches))
    folders = ["event_date", "batch_id"]
    stale: set[tuple] = set()
    if batches and storage.has_data_files(spark, path):
        typed = spark.read.schema(frame.schema).parquet(path).where(F.col("batch_id").isin(batches))
        stale = set(map(tuple, typed.select(folders).distinct().collect()))
    if stale:
        stale -= set(map(tuple, frame.select(folders).distinct().collect()))
    (
        frame.hint("rebalance", "event_date", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id")
        .parquet(path)
    )
    nothing = spark.createDataFrame([], frame.drop(*folders).schema)
    for day, batch in sorted(stale, key=str):
        folder = f"event_date={day or '__HIVE_DEFAULT_PARTITION__'}/batch_id={_folder_text(batch)}"
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{folder}")


def quarantine_schema(contract: FeedContract) -> T.StructType:
    fields = list(contract.silver_schema().fields)
    fields.append(T.StructField("dq_errors", T.ArrayType(T.StringType())))
    fields.append(T.StructField("dq_status", T.StringType()))
    fields.append(T.StructField("batch_id", T.StringType()))
    return T.StructType(fields)


def publish(
    spark: SparkSession,
    deliveries: DataFrame,
    contract: FeedContract,
    silver_path: str,
    quarantine_path: str,
    *,
    sink: str | Callable[[DataFrame], None] = "merge",
    processed_at: Column | None = None,
    batch_col: str = "bronze_date",
    batch_id: Column | None = None,
    silver_schema: T.StructType | None = None,
    after_sequence: tuple[str, ...] = (),
    trace: tuple[str, ...] = (),
    before: Callable[[DataFrame, list], None] | None = None,
) -> list[Row]:
    """Run the batches in ``deliveries`` through to silver and quarantine.

    ``sink`` is ``merge`` (upsert by event id), ``overwrite`` (replace the
    whole silver folder with this run's rows) or a function that stores the rows itself.
    ``after_sequence`` names columns that break an ingested_at tie before the event time
    (a stream's landing position); such a function gets them too. ``trace`` names columns
    that tell where a delivery came from, for its row in quarantine. A merge hands ``before`` the
    rows of the dates that it replaces. Returns one metrics row per
    batch. Fails before any write when a batch does not reconcile.
    """
    keep = (batch_col, *[c for c in after_sequence if c != batch_col])
    assessed = assess_batches(deliveries, contract, processed_at, keep=tuple(dict.fromkeys((*keep, *trace))))
    metrics = batch_counts(assessed, contract, batch_col).collect()
    check_batches(metrics)

    if not callable(sink) and sink not in ("merge", "overwrite"):
        raise ValueError(f"unknown sink {sink!r}")
    schema = silver_schema or contract.silver_schema()
    extra = after_sequence if callable(sink) else ()
    if callable(sink):
        # What it stored before is masked, so all its rows are compared that way, whatever run they came with.
        best = winners(assessed, contract, after_sequence, extra)
    else:
        best = valid_winners(deliveries, contract, processed_at, keep=keep, after_sequence=after_sequence)
    best = best.select(*[typed(best, f) for f in schema.fields], *extra)

    def write_silver() -> None:
        if callable(sink):
            sink(best)
        elif sink == "overwrite":
            merge.write_partitioned(best, silver_path, list(contract.partition_by), mode="overwrite")
        else:
            merge.upsert(
                spark,
                best,
                silver_path,
                key=[contract.event_id_field],
                sequence=[contract.sequence_field, "processed_at"],
                partition_col=contract.partition_by[0],
                schema=schema,
                before=before,
            )

    bid = batch_id if batch_id is not None else F.col(batch_col)
    quarantined = quarantine_rows(assessed, contract, bid, trace)
    if batch_id is None:
        batches = [str(r["bronze_date"]) for r in metrics]
    else:
        batches = [r[0] for r in deliveries.select(bid.cast("string")).distinct().collect()]
    # Silver and quarantine are independent outputs of the checked batch.
    run_all([write_silver, lambda: write_quarantine(quarantined, quarantine_path, batches)])
    return metrics


def typed(frame: DataFrame, f: T.StructField) -> Column:
    if f.name in frame.columns:
        return F.col(f.name).cast(f.dataType).alias(f.name)
    return F.lit(None).cast(f.dataType).alias(f.name)


def metrics_frame(spark: SparkSession, rows: list[Row]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c.name] for c in METRICS_SCHEMA.fields) for r in rows], METRICS_SCHEMA)


def read_silver(spark: SparkSession, path: str, contract: FeedContract) -> DataFrame:
    return spark.read.schema(contract.silver_schema()).parquet(path).select(*contract.silver_columns())


def read_quarantine(spark: SparkSession, path: str, contract: FeedContract) -> DataFrame:
    return spark.read.schema(quarantine_schema(contract)).parquet(path)
