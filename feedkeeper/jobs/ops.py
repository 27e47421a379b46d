"""Quality, reconciliation, audit, skew and alarm jobs over a folder of tables.

Each public function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper import storage, tables
from feedkeeper.contracts import FeedContract
from feedkeeper.jobs.marts import loaded_lake
from feedkeeper.operators import alarms, checks, profile
from feedkeeper.operators.merge import latest_per_key, desc_nulls_last
from feedkeeper.operators.quality import conform, is_valid, mask
from feedkeeper.parallel import run_all
from feedkeeper.plans import silver as sv
from feedkeeper.sources.bronze import small_side

MEASURES = {
    "orders": "gross_amount",
    "payments": "amount",
    "returns": "refund_amount",
    "inventory_movements": "quantity_delta",
    "shipments": None,
}


def _assessed(spark: SparkSession, root: str, dataset: str, contract_key: str | None = None) -> DataFrame:
    contract = tables.contract(spark, root, contract_key or f"{dataset}:v1")
    return sv.assess_batches(tables.read_feed(spark, root, dataset), contract)


def assess_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every order delivery assessed against orders:v1, masked, with its failures."""
    return _assessed(spark, root, "orders").drop("bronze_date")


def _quarantine_frame(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return (
        _assessed(spark, root, dataset)
        .filter(~is_valid())
        .select(
            F.lit(dataset).alias("dataset"),
            "event_id",
            "event_time",
            "ingested_at",
            "event_date",
            "source_system",
            "contract_version",
            "bronze_date",
            "dq_errors",
            "dq_status",
        )
    )


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined deliveries of all five feeds, written to each feed's quarantine table."""
    base = storage.new_run_dir(spark, "quarantine")
    registry = tables.contracts(spark, root)

    def write(dataset: str):
        contract = registry[f"{dataset}:v1"]
        rows = sv.quarantine_rows(_assessed(spark, root, dataset), contract, F.col("bronze_date"))
        return lambda: sv.write_quarantine(rows, f"{base}/{dataset}")

    run_all([write(d) for d in tables.DATASETS])
    parts = []
    for dataset in tables.DATASETS:
        contract = registry[f"{dataset}:v1"]
        stored = sv.read_quarantine(spark, f"{base}/{dataset}", contract)
        parts.append(
            stored.select(
                F.lit(dataset).alias("dataset"),
                "event_id",
                "event_time",
                "ingested_at",
                "event_date",
                "source_system",
                "contract_version",
                F.col("batch_id").cast("date").alias("bronze_date"),
                "dq_errors",
                "dq_status",
            )
        )
    return checks.union_all(parts)


def _batch_counts_all(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for dataset in tables.DATASETS:
        contract = tables.contract(spark, root, f"{dataset}:v1")
        parts.append(sv.batch_counts(_assessed(spark, root, dataset), contract))
    return checks.union_all(parts)


def batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and landing day: the five batch counts and whether they reconcile.

    Raises before returning when a batch does not reconcile.
    """
    counts = _batch_counts_all(spark, root)
    rows = counts.collect()
    sv.check_batches(rows)
    return sv.metrics_frame(spark, rows)


def dedup_latest_event(spark: SparkSession, root: str) -> DataFrame:
    """Within each payments batch, the latest valid delivery of each event id."""
    contract = tables.contract(spark, root, "payments:v1")
    assessed = _assessed(spark, root, "payments").filter(is_valid())
    first = [contract.sequence_field, contract.event_time_field]
    rest = [f.name for f in contract.published_fields if f.name not in first and f.name != contract.event_id_field]
    best = latest_per_key(assessed, ["bronze_date", contract.event_id_field], desc_nulls_last(first + rest))
    return best.select("bronze_date", *[f.name for f in contract.published_fields])


def mask_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Orders under the orders:v2 privacy rules: e-mail hashed, device key removed."""
    contract = tables.contract(spark, root, "orders:v2")
    return conform(tables.read_feed(spark, root, "orders"), contract).select(*mask(contract))


def quarantine_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine errors by source system and contract version, with the first failing event."""
    rows = checks.union_all([_quarantine_frame(spark, root, d) for d in tables.DATASETS])
    return checks.quarantine_breakdown(rows)


def quarantine_rate(spark: SparkSession, root: str, threshold: float = 0.005) -> DataFrame:
    """Quarantined share per batch, alerting on two consecutive breaching batches."""
    return checks.quarantine_rate(_batch_counts_all(spark, root), threshold)


def pii_leak_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published orders under orders:v2 checked for raw personal data."""
    from feedkeeper.jobs.silver import run_dataset

    contract = tables.contract(spark, root, "orders:v2")
    silver = run_dataset(spark, root, "orders", contract_key="orders:v2").silver(spark)
    fields = [(f.name, f.pii_action) for f in contract.fields if f.pii_action]
    return checks.pii_audit(silver, contract.dataset, fields)


def source_totals(assessed: DataFrame, silver: DataFrame, contract: FeedContract) -> DataFrame:
    """One row of totals over the assessed deliveries of a feed and over its silver table."""
    event = F.col(contract.event_id_field)
    bronze = assessed.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct(event).alias("bronze_events"),
        F.count_distinct(F.when(is_valid(), event)).alias("valid_events"),
    )
    measure = MEASURES[contract.dataset]
    amount = F.sum(F.col(measure).cast("decimal(38,2)")) if measure else F.lit(None)
    loaded = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct(*[F.col(k) for k in contract.business_keys]).alias("silver_business_keys"),
        amount.cast("decimal(38,2)").alias("silver_amount"),
    )
    name = F.lit(contract.dataset).alias("dataset")
    return bronze.select(name, "*").join(loaded.select(name, "*"), "dataset").select(
        "*", (F.col("valid_events") == F.col("silver_rows")).alias("matched")
    )


def reconcile_source_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bronze row, event and amount totals against the stored silver table, per dataset."""
    lake = loaded_lake(spark, root)
    return checks.union_all(
        [source_totals(_assessed(spark, root, d), lake.silver(d), lake.contracts[d]) for d in tables.DATASETS]
    )


def output_equivalence(spark: SparkSession, root: str) -> DataFrame:
    """Baseline stock-movement silver against silver after the v2 replay, by row content."""
    from feedkeeper.jobs.marts import silver_of
    from feedkeeper.jobs.silver import replay_quarantine

    baseline = silver_of(spark, root, "inventory_movements")
    candidate = replay_quarantine(spark, root)
    ignored = {"processed_at", "contract_version"}
    columns = [c for c in baseline.columns if c not in ignored]

    def comparable(frame: DataFrame) -> DataFrame:
        return frame.select(*[F.col(c).cast("bigint").alias(c) if c == "quantity_delta" else F.col(c) for c in columns])

    return checks.multiset_difference(comparable(baseline), comparable(candidate), columns)


def hot_key_profile(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k SKUs with most stock-movement deliveries and their share of all rows."""
    return profile.top_k_shares(tables.read_feed(spark, root, "inventory_movements"), "sku", k)


def hot_key_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter SKUs of stock movements from a fixed-size Misra-Gries summary."""
    return profile.heavy_hitter_shares(tables.read_feed(spark, root, "inventory_movements"), "sku")


def threshold_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Stream and quarantine alarm windows from the monitoring samples."""
    return alarms.threshold_alarm(tables.read_table(spark, root, "monitor_samples"))


INGEST_LAG_RULE = alarms.AlarmRule("lag_ms", "max", 300000.0, 3)


def ingest_lag_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Consumer lag alarm: per dataset, three consecutive windows with maximum lag over five minutes."""
    lags = checks.union_all(
        [
            tables.read_feed(spark, root, d).select(
                F.lit(d).alias("dataset"),
                "ingested_at",
                ((F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1000.0)).alias("lag_ms"),
            )
            for d in tables.DATASETS
        ]
    )
    return alarms.single_rule_alarm(lags, ["dataset"], "ingested_at", "lag_ms", INGEST_LAG_RULE)


LOOKBACK_DAYS = 3


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and landing day: how late deliveries arrive against their event time.

    ``late_rows`` arrive more than an hour after the event, ``very_late_rows``
    more than a day, ``early_rows`` before it (clock skew). ``outside_lookback_rows``
    carry an event date older than the three-day window an incremental mart
    refresh right after this batch recomputes, so only a full refresh reflects
    them. One aggregation per feed, partially aggregated before its shuffle.
    """
    from feedkeeper.functions.scalars import utc_date

    parts = []
    for d in tables.DATASETS:
        feed = tables.read_feed(spark, root, d).filter(F.col("event_time").isNotNull() & F.col("ingested_at").isNotNull())
        lag = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
        cutoff = F.date_sub(F.col("bronze_date"), LOOKBACK_DAYS - 1)
        parts.append(
            feed.groupBy("bronze_date").agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.count_if(lag > 3600).alias("late_rows"),
                F.count_if(lag > 86400).alias("very_late_rows"),
                F.count_if(lag < 0).alias("early_rows"),
                F.count_if(utc_date(F.col("event_time")) < cutoff).alias("outside_lookback_rows"),
                F.max(lag).cast("double").alias("max_lag_seconds"),
            ).select(F.lit(d).alias("dataset"), "*")
        )
    return checks.union_all(parts)


def manifest_file_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Bronze files whose delivered rows differ from the ready marker's expected count.

    Files are compared on (dataset, source_file): marker rows repeated in the
    manifest count once; a file the manifest lists without deliveries has 0
    delivered rows; a delivered file of a ready day missing from its manifest has
    a null expected count. Matching files are not reported.
    """
    markers = (
        tables.read_table(spark, root, "ready_markers")
        .distinct()
        .groupBy("dataset", "source_file")
        .agg(F.min("manifest_date").alias("manifest_date"), F.sum("expected_rows").cast("bigint").alias("expected_rows"))
    )
    ready = markers.select(F.col("manifest_date").alias("bronze_date")).distinct()
    delivered = checks.union_all(
        [
            tables.read_feed(spark, root, d)
            .groupBy("source_file", "bronze_date")
            .agg(F.count(F.lit(1)).alias("delivered_rows"))
            .select(F.lit(d).alias("dataset"), "source_file", "bronze_date", "delivered_rows")
            for d in tables.DATASETS
        ]
    )
    files = markers.join(delivered, ["dataset", "source_file"], "full_outer")
    # The ready set has one row per calendar day; it is broadcast after a size check.
    ready_days = small_side(ready.withColumnRenamed("bronze_date", "_ready_day"))
    files = files.join(ready_days, F.col("bronze_date") == F.col("_ready_day"), "left")
    listed_or_ready = F.col("manifest_date").isNotNull() | F.col("_ready_day").isNotNull()
    delivered_rows = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint")
    return files.filter(listed_or_ready).select(
        "dataset",
        F.coalesce("manifest_date", "bronze_date").alias("day"),
        "source_file",
        "expected_rows",
        delivered_rows.alias("delivered_rows"),
    ).filter(F.col("expected_rows").isNull() | (F.col("expected_rows") != F.col("delivered_rows")))


def silver_partition_files(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per partition of the silver stock movements table, to plan compaction."""
    from feedkeeper.jobs.silver import run_dataset
    from feedkeeper.operators.compaction import file_stats

    run = run_dataset(spark, root, "inventory_movements")
    return file_stats(spark, run.silver_path, run.contract.silver_schema(), "event_date")


def quarantine_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and landing day: quarantined deliveries whose event never reached silver.

    An event is unresolved when none of its deliveries is valid, so no retry
    repaired it; these are the rows a replay under a corrected contract, or a
    fix at the producer, would have to recover. ``quarantined_rows`` counts all
    quarantined deliveries of the day, ``unresolved_rows`` and
    ``unresolved_events`` those of unresolved events (a null event id is
    always unresolved).

    Deliveries are first counted per (event id, landing day) with map-side
    partial aggregation, so the per-event window that follows holds at most one
    row per landing day, however many deliveries one event id has.
    """
    parts = []
    for d in tables.DATASETS:
        contract = tables.contract(spark, root, f"{d}:v1")
        eid = contract.event_id_field
        per_day = (
            _assessed(spark, root, d)
            .groupBy(eid, "bronze_date")
            .agg(
                F.count_if(~is_valid()).alias("_invalid"),
                F.max(is_valid().cast("int")).alias("_valid_here"),
            )
        )
        any_valid = F.max("_valid_here").over(Window.partitionBy(eid))
        flagged = per_day.withColumn("_resolved", F.col(eid).isNotNull() & (any_valid == 1)).filter(
            F.col("_invalid") > 0
        )
        unresolved = ~F.col("_resolved")
        parts.append(
            flagged.groupBy("bronze_date")
            .agg(
                F.sum("_invalid").cast("bigint").alias("quarantined_rows"),
                F.coalesce(F.sum(F.when(unresolved, F.col("_invalid"))), F.lit(0)).cast("bigint").alias("unresolved_rows"),
                F.count_if(unresolved & F.col(eid).isNotNull()).alias("unresolved_events"),
            )
            .select(F.lit(d).alias("dataset"), "bronze_date", "quarantined_rows", "unresolved_rows", "unresolved_events")
        )
    return checks.union_all(parts)


def silver_guarantees(spark: SparkSession, root: str) -> DataFrame:
    """Audit the published silver tables against the pipeline's promises.

    Per dataset, after publishing every batch: ``duplicate_rows`` (rows beyond
    one per event id), ``null_identity_rows`` (rows missing the event id, event
    time, ingestion time or a business key) and ``invalid_hash_rows`` (hashed
    personal fields that are not 64 lower-case hex characters). ``passed`` when
    all three are zero. The five tables are written concurrently and audited as
    stored.
    """
    from feedkeeper.jobs.silver import run_dataset

    runs = run_all([(lambda d=d: run_dataset(spark, root, d)) for d in tables.DATASETS])
    parts = []
    for d, run in zip(tables.DATASETS, runs):
        c = run.contract
        silver = run.silver(spark)
        identity = [c.event_id_field, c.event_time_field, c.sequence_field, *c.business_keys]
        missing = F.lit(False)
        for name in identity:
            missing = missing | F.col(name).isNull()
        bad_hash = F.lit(False)
        for f in c.fields:
            if f.pii_action == "sha256":
                bad_hash = bad_hash | (F.col(f.name).isNotNull() & ~F.col(f.name).rlike(checks.HEX_DIGEST))
        parts.append(
            silver.agg(
                F.count(F.lit(1)).alias("silver_rows"),
                F.count_distinct(c.event_id_field).alias("distinct_events"),
                F.count_if(missing).alias("null_identity_rows"),
                F.count_if(bad_hash).alias("invalid_hash_rows"),
            ).select(
                F.lit(d).alias("dataset"),
                "silver_rows",
                (F.col("silver_rows") - F.col("distinct_events")).alias("duplicate_rows"),
                "null_identity_rows",
                "invalid_hash_rows",
            )
        )
    audit = checks.union_all(parts)
    return audit.withColumn(
        "passed", (F.col("duplicate_rows") == 0) & (F.col("null_identity_rows") == 0) & (F.col("invalid_hash_rows") == 0)
    )
