"""The tables a deployment reads, by name, under one root folder.

Each table is one Parquet dataset at ``<root>/<name>.parquet``. Feeds are the
bronze deliveries of one dataset, already typed by their contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.contracts import FeedContract, contracts_from_frames

# Bronze feed table of each dataset.
FEED_TABLES = {
    "orders": "order_events",
    "payments": "payment_events",
    "inventory_movements": "movement_events",
    "shipments": "shipment_events",
    "returns": "return_events",
}

DATASETS = tuple(FEED_TABLES)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return read_table(spark, root, FEED_TABLES[dataset])


_REGISTRY_CACHE: dict[tuple[str, str], dict[str, FeedContract]] = {}


def contracts(spark: SparkSession, root: str) -> dict[str, FeedContract]:
    """The contract registry of a root folder, read once per application.

    Contract tables are fixed metadata of a few rows, so the parsed registry is
    kept for the life of the Spark application.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    if key not in _REGISTRY_CACHE:
        _REGISTRY_CACHE[key] = contracts_from_frames(
            read_table(spark, root, "feed_contracts"), read_table(spark, root, "contract_fields")
        )
    return _REGISTRY_CACHE[key]


def contract(spark: SparkSession, root: str, key: str) -> FeedContract:
    return contracts(spark, root)[key]
