"""Contract enforcement: project, assess, mask and split.

``assess`` is a pure projection (no shuffle). Rules are evaluated on the raw
values and masking runs afterwards, so a hashed field can still carry rules
and a dropped field can still be checked before it is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.contracts import FeedContract, FieldSpec
from feedkeeper.functions.scalars import error_array, pii_hash, utc_date

VALID = "VALID"
QUARANTINED = "QUARANTINED"


def conform(frame: DataFrame, contract: FeedContract) -> DataFrame:
    """Select the declared fields in contract order, typed as declared.

    A declared field the frame lacks becomes a typed null (a new optional field);
    a field of another type is cast (a widened number). Undeclared columns are
    left out.
    """
    return frame.select(*declared_columns(frame, contract))


def declared_columns(frame: DataFrame, contract: FeedContract) -> list[Column]:
    present = dict(frame.dtypes)
    cols = []
    for f in contract.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.spark_type).alias(f.name))
        elif present[f.name] != f.spark_type.simpleString():
            cols.append(F.col(f.name).cast(f.spark_type).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return cols


def field_rules(f: FieldSpec) -> list[Column]:
    """Failure codes of one field, in the order required, enum, minimum."""
    c = F.col(f.name)
    codes: list[Column] = []
    if f.required:
        codes.append(F.when(c.isNull(), F.lit(f"{f.name}:required")))
    if f.allowed_values:
        literal_values = [F.lit(v).cast(f.spark_type) for v in f.allowed_values]
        codes.append(F.when(c.isNotNull() & ~c.isin(*literal_values), F.lit(f"{f.name}:unsupported_value")))
    bound = f.minimum_literal()
    if bound is not None:
        codes.append(F.when(c < F.lit(bound).cast(f.spark_type), F.lit(f"{f.name}:below_minimum")))
    return codes


def field_valid(f: FieldSpec) -> Column:
    """True when none of the field's rules fires (never null)."""
    c = F.col(f.name)
    ok = F.lit(True)
    if f.required:
        ok = ok & c.isNotNull()
    if f.allowed_values:
        ok = ok & (c.isNull() | c.isin(*[F.lit(v).cast(f.spark_type) for v in f.allowed_values]))
    bound = f.minimum_literal()
    if bound is not None:
        ok = ok & (c.isNull() | (c >= F.lit(bound).cast(f.spark_type)))
    return ok


def valid_predicate(contract: FeedContract) -> Column:
    """The rules as one boolean: equal to "no failure codes", and pushable to scans."""
    ok = F.lit(True)
    for f in contract.fields:
        ok = ok & field_valid(f)
    return ok


def error_codes(contract: FeedContract) -> Column:
    codes: list[Column] = []
    for f in contract.fields:
        codes.extend(field_rules(f))
    return error_array(codes)


def mask(contract: FeedContract) -> list[Column]:
    """Published declared columns with privacy actions applied."""
    cols = []
    for f in contract.fields:
        if f.pii_action == "drop":
            continue
        if f.pii_action == "sha256":
            cols.append(pii_hash(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return cols


def lineage(contract: FeedContract, processed_at: Column) -> list[Column]:
    return [
        utc_date(F.col(contract.event_time_field)).alias("event_date"),
        F.lit(contract.source_system).alias("source_system"),
        F.lit(contract.version).cast("int").alias("contract_version"),
        processed_at.cast("timestamp").alias("processed_at"),
    ]


def assess(
    frame: DataFrame,
    contract: FeedContract,
    processed_at: Column,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Attach ``dq_errors`` and ``dq_status`` to every row, then mask.

    One output row per input row. Columns: the published contract fields in
    contract order, the four lineage columns, ``dq_errors``, ``dq_status`` and
    any ``keep`` columns (batch identity, landing position) carried through.
    """
    kept = [F.col(k) for k in keep]
    raw = frame.select(*declared_columns(frame, contract), processed_at.cast("timestamp").alias("_processed_at"), *kept)
    status = F.when(valid_predicate(contract), F.lit(VALID)).otherwise(F.lit(QUARANTINED))
    return raw.select(
        *mask(contract),
        *lineage(contract, F.col("_processed_at")),
        error_codes(contract).alias("dq_errors"),
        status.alias("dq_status"),
        *kept,
    )


def is_valid() -> Column:
    return F.col("dq_status") == F.lit(VALID)


def split(assessed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows without the quality columns, and quarantined rows with them."""
    valid = assessed.filter(is_valid()).drop("dq_errors", "dq_status")
    quarantined = assessed.filter(~is_valid())
    return valid, quarantined


IMPACT = (
    "dataset string, old_version int, new_version int, bronze_date date, input_rows long, valid_old long, valid_new long, "
    "newly_quarantined long, newly_valid long"
)


def change_impact(deliveries: DataFrame, old: FeedContract, new: FeedContract) -> DataFrame:
    """Per landing day, how many deliveries are valid under either contract, and how many change sides.

    Both are assessed in one scan. A field that the deliveries lack is null.
    """
    missing = {f.name: F.lit(None).cast(f.spark_type) for f in (*old.fields, *new.fields) if f.name not in deliveries.columns}
    both = deliveries.withColumns(missing).select(
        "bronze_date", valid_predicate(old).alias("was_valid"), valid_predicate(new).alias("is_valid")
    )
    return (
        both.groupBy("bronze_date")
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if("was_valid").alias("valid_old"),
            F.count_if("is_valid").alias("valid_new"),
            F.count_if(F.expr("was_valid and not is_valid")).alias("newly_quarantined"),
            F.count_if(F.expr("is_valid and not was_valid")).alias("newly_valid"),
        )
        .select(
            F.lit(new.dataset).alias("dataset"),
            F.lit(old.version).alias("old_version"),
            F.lit(new.version).alias("new_version"),
            "bronze_date",
            "input_rows",
            "valid_old",
            "valid_new",
            "newly_quarantined",
            "newly_valid",
        )
    )
