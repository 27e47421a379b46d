"""Replaying quarantined events from bronze under a corrected contract."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedkeeper import storage
from feedkeeper.contracts import FeedContract
from feedkeeper.functions.scalars import instant
from feedkeeper.operators import merge
from feedkeeper.plans import silver as sv


def replay(
    spark: SparkSession,
    bronze,
    silver_path: str,
    quarantine_path: str,
    old: FeedContract,
    new: FeedContract,
    as_of,
) -> list:
    """Re-assess every delivery of the quarantined event ids under ``new`` and merge.

    The deliveries come from bronze (all of them, not the masked quarantine
    copies). Valid ones are upserted into silver with the usual sequence rule;
    since the replay's as-of instant is the latest, an equal arrival refreshes
    the row under the new contract version. The quarantine rows of replayed
    events are replaced by the new assessment, so only rows still invalid remain,
    with their new reasons. Returns the replay's batch counts.

    A first pass over the event id and landing day alone tells which days hold such events; only those
    days are then read in full, and only their batches' quarantine folders replaced.
    """
    quarantine = sv.read_quarantine(spark, quarantine_path, old)
    replayed_ids = quarantine.select(new.event_id_field).filter(F.col(new.event_id_field).isNotNull()).distinct()
    landed = bronze.select(new.event_id_field, "bronze_date").join(replayed_ids, new.event_id_field, "left_semi")
    days = sorted(r[0] for r in landed.select("bronze_date").distinct().collect())
    deliveries = bronze.filter(F.col("bronze_date").isin(days)).join(replayed_ids, new.event_id_field, "left_semi")
    stamp = instant(as_of)
    assessed = sv.assess_batches(deliveries, new, processed_at=stamp, keep=("bronze_date",)).withColumn(
        "_replay", F.lit("replay")
    )
    metrics = sv.batch_counts(assessed, new, "_replay").collect()
    sv.check_batches(metrics)

    schema = new.silver_schema()
    # All deliveries bear one stamp here, so the landing day decides between equal arrivals, as it did for the batches.
    best = sv.valid_winners(deliveries, new, stamp, after_sequence=("bronze_date",))
    merge.upsert(
        spark,
        best,
        silver_path,
        key=[new.event_id_field],
        sequence=[new.sequence_field, "processed_at"],
        partition_col=new.partition_by[0],
        schema=schema,
    )

    qschema = sv.quarantine_schema(new)
    emptied = quarantine.filter(F.col(new.event_id_field).isNotNull()).select("batch_id").distinct()
    batches = {r[0] for r in emptied.collect()} | {str(day) for day in days}
    kept = quarantine.filter(F.col("batch_id").isin(sorted(batches)) & F.col(new.event_id_field).isNull())
    # Under their own batch's id, so a later rerun of that batch replaces them.
    still_bad = sv.quarantine_rows(assessed, new, F.col("bronze_date"))
    # Rows from before a column was added lack it.
    content = kept.select(*[sv.typed(kept, f) for f in qschema.fields]).unionByName(
        still_bad.select(*[sv.typed(still_bad, f) for f in qschema.fields])
    )
    staged = storage.new_run_dir(spark, "quarantine-stage")
    content.write.parquet(staged)
    sv.write_quarantine(spark.read.schema(qschema).parquet(staged), quarantine_path, batches)
    storage.remove_own(spark, staged)
    return metrics
