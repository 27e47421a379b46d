"""Landing, scanning and table-creation jobs over a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper import storage, tables
from feedkeeper.sources import bronze, json_scan
from feedkeeper.sources.silver_tables import create_silver_tables as create_tables
from feedkeeper.sources.silver_tables import describe_tables


def scan_contract_json(spark: SparkSession, root: str) -> DataFrame:
    """Raw order JSON lines read with the orders:v1 schema, permissively."""
    contract = tables.contract(spark, root, "orders:v1")
    lines = tables.read_table(spark, root, "bronze_lines").filter(F.col("dataset") == "orders")
    return json_scan.parse_lines(lines, contract, keep=("record_id",))


def scan_bronze_partition(spark: SparkSession, root: str, ds=date(2026, 4, 15)) -> DataFrame:
    """Order deliveries that landed on day ``ds``, across all its hours."""
    return bronze.scan_partition(tables.read_feed(spark, root, "orders"), ds)


def scan_ready_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Stock movement deliveries of landing days that carry a ready marker."""
    return bronze.scan_ready(tables.read_feed(spark, root, "inventory_movements"), tables.read_table(spark, root, "ready_markers"))


def malformed_bronze_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines that are not well-formed JSON, with their location and length only."""
    return json_scan.malformed_lines(tables.read_table(spark, root, "bronze_lines"))


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw lines into a new bronze folder, partitioned by dataset, day and hour."""
    target = storage.new_run_dir(spark, "bronze")
    return bronze.land_bronze(spark, tables.read_table(spark, root, "bronze_lines"), target)


def create_silver_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the five v1 silver tables if absent and report their columns."""
    registry = tables.contracts(spark, root)
    v1 = [c for c in registry.values() if c.version == 1]
    location = storage.new_run_dir(spark, "silver-tables")
    names = create_tables(spark, v1, location)
    return describe_tables(spark, v1, names)


__all__ = [
    "create_silver_tables",
    "land_bronze",
    "malformed_bronze_lines",
    "scan_bronze_partition",
    "scan_contract_json",
    "scan_ready_partitions",
]
