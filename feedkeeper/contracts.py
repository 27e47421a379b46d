"""Feed contracts: the declared shape and rules of each event feed.

A contract names a dataset and version, the event id and event time
columns, the business key, the silver partition columns and an ordered
list of fields. Each field has a type, a required flag, an optional enum,
an optional lower bound and an optional privacy action (``sha256`` or
``drop``).

Contracts are small metadata (a few rows per feed), so they are read from
the contract tables once and handed to the DataFrame operators as plain
Python objects. No data rows pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven contract type names and the Spark types they map to.
CONTRACT_TYPES: dict[str, T.DataType] = {
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "decimal(18,2)": T.DecimalType(18, 2),
    "integer": T.IntegerType(),
    "long": T.LongType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}

PII_ACTIONS = ("sha256", "drop")

# Lineage columns appended to every silver row, in this order.
LINEAGE_COLUMNS = ("event_date", "source_system", "contract_version", "processed_at")
LINEAGE_TYPES: dict[str, T.DataType] = {
    "event_date": T.DateType(),
    "source_system": T.StringType(),
    "contract_version": T.IntegerType(),
    "processed_at": T.TimestampType(),
}


class ContractError(ValueError):
    """A contract that breaks one of the well-formedness rules."""


@dataclass(frozen=True)
class FieldSpec:
    name: str
    data_type: str
    required: bool = False
    allowed_values: tuple[str, ...] = ()
    minimum: float | None = None
    pii_action: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return CONTRACT_TYPES[self.data_type]

    @property
    def published_type(self) -> T.DataType:
        """The type in silver: a hash is text, whatever it was made from."""
        return T.StringType() if self.pii_action == "sha256" else self.spark_type

    def minimum_literal(self):
        """The lower bound as a value of the field's own type, where exact."""
        if self.minimum is None:
            return None
        if self.data_type == "decimal(18,2)":
            return Decimal(repr(float(self.minimum))).quantize(Decimal("0.01"))
        if self.data_type in ("integer", "long") and float(self.minimum).is_integer():
            return int(self.minimum)
        return float(self.minimum)


@dataclass(frozen=True)
class FeedContract:
    dataset: str
    version: int
    source_system: str
    event_id_field: str
    event_time_field: str
    business_keys: tuple[str, ...]
    partition_by: tuple[str, ...]
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)
    sequence_field: str = "ingested_at"

    @property
    def key(self) -> str:
        return f"{self.dataset}:v{self.version}"

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def published_fields(self) -> list[FieldSpec]:
        """Declared fields that reach silver: dropped ones are left out."""
        return [f for f in self.fields if f.pii_action != "drop"]

    def read_schema(self) -> T.StructType:
        """The explicit schema of the raw feed, one nullable field per declaration.

        Spark's readers make every field nullable, so ``required`` is enforced by
        the quality rules and not by the schema.
        """
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    def silver_schema(self) -> T.StructType:
        cols = [T.StructField(f.name, f.published_type, True) for f in self.published_fields]
        cols += [T.StructField(c, LINEAGE_TYPES[c], True) for c in LINEAGE_COLUMNS]
        return T.StructType(cols)

    def silver_columns(self) -> list[str]:
        return [f.name for f in self.published_fields] + list(LINEAGE_COLUMNS)

    def validate(self) -> "FeedContract":
        if self.version < 1:
            raise ContractError(f"{self.key}: version must be at least 1")
        names = self.field_names
        if len(set(names)) != len(names):
            raise ContractError(f"{self.key}: field names must be unique")
        for f in self.fields:
            if f.data_type not in CONTRACT_TYPES:
                raise ContractError(f"{self.key}: unsupported type {f.data_type!r} for {f.name}")
            if f.pii_action is not None and f.pii_action not in PII_ACTIONS:
                raise ContractError(f"{self.key}: unsupported privacy action {f.pii_action!r}")
        for name in (self.event_id_field, self.event_time_field, self.sequence_field, *self.business_keys):
            if name not in names:
                raise ContractError(f"{self.key}: {name} is not declared")
            if not self.field(name).required:
                raise ContractError(f"{self.key}: {name} must be required")
        for name in self.partition_by:
            if name not in names and name not in LINEAGE_COLUMNS:
                raise ContractError(f"{self.key}: partition column {name} is unknown")
        return self


def contracts_from_frames(feeds: DataFrame, fields: DataFrame) -> dict[str, FeedContract]:
    """Build the contract registry from the two contract tables.

    ``feeds`` has one row per contract; ``fields`` one row per declared field.
    Rows repeated in ``fields`` for the same (contract_key, position) are copies
    and count once.
    """
    field_rows = (
        fields.dropDuplicates(["contract_key", "position"])
        .orderBy("contract_key", "position")
        .collect()
    )
    by_key: dict[str, list[FieldSpec]] = {}
    for r in field_rows:
        allowed = tuple(r["allowed_values"]) if r["allowed_values"] is not None else ()
        minimum = r["minimum"]
        if minimum is not None and minimum != minimum:  # NaN means no bound
            minimum = None
        by_key.setdefault(r["contract_key"], []).append(
            FieldSpec(
                name=r["field_name"],
                data_type=r["data_type"].strip().lower(),
                required=bool(r["required"]),
                allowed_values=allowed,
                minimum=minimum,
                pii_action=r["pii_action"],
            )
        )
    registry: dict[str, FeedContract] = {}
    feed_rows = feeds.collect()
    by_key = _carry_privacy_actions(by_key, {r["contract_key"]: r["dataset"] for r in feed_rows})
    for r in feed_rows:
        contract = FeedContract(
            dataset=r["dataset"],
            version=int(r["version"]),
            source_system=r["source_system"],
            event_id_field=r["event_id_field"],
            event_time_field=r["event_time_field"],
            business_keys=tuple(r["business_keys"]),
            partition_by=tuple(r["partition_by"]),
            fields=tuple(by_key.get(r["contract_key"], [])),
        ).validate()
        registry[contract.key] = contract
    return registry


def _carry_privacy_actions(
    by_key: dict[str, list[FieldSpec]], dataset_of: dict[str, str]
) -> dict[str, list[FieldSpec]]:
    """A field personal in one version of a dataset's contract is personal in all of them.

    A privacy action missing from one version never publishes raw personal data:
    the field takes the action another version of the same dataset gives it.
    """
    actions: dict[tuple[str, str], str] = {}
    for key, specs in by_key.items():
        for f in specs:
            if f.pii_action:
                actions.setdefault((dataset_of.get(key, key), f.name), f.pii_action)
    out = {}
    for key, specs in by_key.items():
        ds = dataset_of.get(key, key)
        out[key] = [
            f if f.pii_action or (ds, f.name) not in actions else replace(f, pii_action=actions[(ds, f.name)])
            for f in specs
        ]
    return out


def load_contracts(spark: SparkSession, feeds_path: str, fields_path: str) -> dict[str, FeedContract]:
    return contracts_from_frames(spark.read.parquet(feeds_path), spark.read.parquet(fields_path))
