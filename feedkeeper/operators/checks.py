"""Data tests and operational audits.

Every check returns its violations or a small summary as a DataFrame; none
raises, so the caller decides whether a failure stops the run. Each is one
aggregation per input, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions.scalars import instant, row_hash

FRESHNESS_WARN_SECONDS = 30 * 60
FRESHNESS_ERROR_SECONDS = 90 * 60
HEX_DIGEST = "^[0-9a-f]{64}$"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null(targets: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """One row per (model, column): rows where the column is null, and whether none are."""
    parts = []
    for model, frame, columns in targets:
        counts = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
            ).alias("s")
        )
        parts.append(stacked.select(F.lit(model).alias("model"), "s.column_name", "s.null_rows"))
    return union_all(parts).withColumn("passed", F.col("null_rows") == 0)


def unique(targets: list[tuple[str, DataFrame]], column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in more than one row of a model."""
    parts = []
    for model, frame in targets:
        repeated = (
            frame.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
        )
        parts.append(repeated.select(F.lit(model).alias("model"), F.col(column), "row_count"))
    return union_all(parts)


def grain_key(keys: list[str]) -> Column:
    """Key values joined with ``|``: dates as yyyy-MM-dd, null as empty."""
    parts = []
    for k in keys:
        c = F.col(k)
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws("|", *parts)


def grain(targets: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Composite keys that occur in more than one row of a model."""
    parts = []
    for model, frame, keys in targets:
        repeated = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
        parts.append(repeated.select(F.lit(model).alias("model"), grain_key(keys).alias("grain_key"), "row_count"))
    return union_all(parts)


def freshness(frames: list[tuple[str, DataFrame]], as_of) -> DataFrame:
    """Newest ``processed_at`` per table, its age at ``as_of`` and a pass/warn/error status."""
    ref = instant(as_of)
    parts = [
        frame.agg(F.max("processed_at").alias("latest_processed_at")).select(
            F.lit(name).alias("table_name"), "latest_processed_at"
        )
        for name, frame in frames
    ]
    age = (F.unix_micros(ref) - F.unix_micros(F.col("latest_processed_at"))) / F.lit(1_000_000)
    return union_all(parts).select(
        "table_name",
        "latest_processed_at",
        F.floor(age).cast("bigint").alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("age_seconds").isNull(), "error")
        .when(F.col("age_seconds") > FRESHNESS_ERROR_SECONDS, "error")
        .when(F.col("age_seconds") > FRESHNESS_WARN_SECONDS, "warn")
        .otherwise("pass"),
    )


def quarantine_breakdown(quarantine: DataFrame) -> DataFrame:
    """Error counts by source system and contract version, with the first failing event.

    The first event is the one with the smallest non-null ``ingested_at``, ties by
    the smallest event id (nulls last); a ``min`` over a struct keeps it in one pass.
    """
    exploded = quarantine.select(
        "source_system",
        "contract_version",
        F.explode("dq_errors").alias("error"),
        "event_id",
        "ingested_at",
    )
    first = F.min(
        F.when(
            F.col("ingested_at").isNotNull(),
            F.struct(F.col("ingested_at"), F.col("event_id").isNull().alias("no_id"), F.col("event_id")),
        )
    )
    return (
        exploded.groupBy("source_system", "contract_version", "error")
        .agg(F.count(F.lit(1)).alias("error_count"), first.alias("_first"))
        .select(
            "source_system",
            "contract_version",
            "error",
            "error_count",
            F.col("_first.event_id").alias("first_event_id"),
            F.col("_first.ingested_at").alias("first_ingested_at"),
        )
    )


def quarantine_rate(counts: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Quarantined share per batch; alert when it breaches in this and the previous batch.

    ``counts`` has one row per (dataset, bronze_date) batch, so the window runs
    over a few rows per dataset.
    """
    rate = F.col("quarantined_rows") / F.col("input_rows")
    w = Window.partitionBy("dataset").orderBy("bronze_date")
    with_rate = counts.select(
        "dataset",
        "bronze_date",
        "input_rows",
        "quarantined_rows",
        rate.cast("double").alias("quarantine_rate"),
    ).withColumn("breach", F.col("quarantine_rate") > F.lit(threshold))
    return with_rate.withColumn("alert", F.col("breach") & F.coalesce(F.lag("breach").over(w), F.lit(False)))


def pii_audit(silver: DataFrame, dataset: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Per privacy field: rows checked and rows that leak raw personal data."""
    parts = []
    present = set(silver.columns)
    for name, action in fields:
        if action == "sha256":
            agg = silver.agg(
                F.count(F.col(name)).alias("checked_rows"),
                F.count_if(F.col(name).isNotNull() & ~F.col(name).rlike(HEX_DIGEST)).alias("violations"),
            )
        else:
            rows = F.count(F.lit(1))
            agg = silver.agg(rows.alias("checked_rows"), (rows if name in present else F.lit(0)).cast("bigint").alias("violations"))
        parts.append(
            agg.select(
                F.lit(dataset).alias("dataset"),
                F.lit(name).alias("field_name"),
                F.lit(action).alias("pii_action"),
                "checked_rows",
                "violations",
            )
        )
    return union_all(parts)


def multiset_difference(baseline: DataFrame, candidate: DataFrame, columns: list[str]) -> DataFrame:
    """Compare two tables as multisets of rows over ``columns``.

    Rows are fingerprinted (SHA-256 of their JSON) and counted per fingerprint
    on each side; a full outer join of the two count tables gives the rows only
    in one side, counting multiplicity. No row pairs are enumerated.
    """

    def counted(frame: DataFrame, name: str) -> DataFrame:
        return (
            frame.select(row_hash([F.col(c) for c in columns]).alias("_h"))
            .groupBy("_h")
            .agg(F.count(F.lit(1)).alias(name))
        )

    both = counted(baseline, "_b").join(counted(candidate, "_c"), "_h", "full_outer").fillna(0, ["_b", "_c"])
    def total(c: Column, name: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)

    return both.agg(
        total(F.col("_b"), "baseline_rows"),
        total(F.col("_c"), "candidate_rows"),
        total(F.greatest(F.col("_b") - F.col("_c"), F.lit(0)), "only_baseline"),
        total(F.greatest(F.col("_c") - F.col("_b"), F.lit(0)), "only_candidate"),
        total(F.least("_b", "_c"), "matched"),
    ).withColumn("identical", (F.col("only_baseline") == 0) & (F.col("only_candidate") == 0))
