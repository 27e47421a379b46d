"""Catalog tables for silver, created from the contracts.

Each table is an external Parquet table partitioned by ``event_date``. The
column layout is the contract's: declared fields in position order, then
the four lineage columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedkeeper.contracts import FeedContract

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _quoted(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def table_name(contract: FeedContract, prefix: str = "silver_") -> str:
    return f"{prefix}{contract.dataset}"


def create_silver_tables(
    spark: SparkSession, contracts: list[FeedContract], location: str, prefix: str = "silver_"
) -> dict[str, str]:
    """``CREATE TABLE IF NOT EXISTS`` for each contract; an existing table is left as it is."""
    names = {}
    for c in sorted(contracts, key=lambda c: c.dataset):
        name = table_name(c, prefix)
        cols = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in c.silver_schema().fields)
        parts = ", ".join(_quoted(p) for p in c.partition_by)
        path = f"{location}/{c.dataset}".replace("'", "")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quoted(name)} ({cols}) USING parquet "
            f"PARTITIONED BY ({parts}) LOCATION '{path}'"
        )
        names[c.dataset] = name
    return names


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("spark_type", T.StringType()),
        T.StructField("partition_column", T.BooleanType()),
    ]
)


def describe_tables(spark: SparkSession, contracts: list[FeedContract], names: dict[str, str]) -> DataFrame:
    """One row per silver column in contract layout, with its catalog type and partitioning."""
    rows = []
    for c in sorted(contracts, key=lambda c: c.dataset):
        catalog = spark.catalog.listColumns(names[c.dataset])
        types = {col.name: col.dataType for col in catalog}
        partitions = {col.name for col in catalog if col.isPartition}
        for i, f in enumerate(c.silver_schema().fields, start=1):
            rows.append((c.dataset, i, f.name, types.get(f.name, f.dataType.simpleString()), f.name in partitions))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
