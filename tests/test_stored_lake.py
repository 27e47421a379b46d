"""One lake across several runs. The deliveries are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from feedkeeper import tables
from feedkeeper.plans import marts as m
from feedkeeper.plans import silver as sv
from feedkeeper.sources import bronze
from tests.support import data_root

MAY_1 = date(2026, 5, 1)
MAY_9 = date(2026, 5, 9)
MAY_10 = date(2026, 5, 10)


def paid(event: str, on: date, landed: date, gross: str, store: str = "ST-1") -> dict:
    noon = datetime(on.year, on.month, on.day, 12)
    return {
        "event_id": event,
        "event_time": noon,
        "ingested_at": datetime(landed.year, landed.month, landed.day, 13),
        "order_id": f"order-of-{event}",
        "customer_id": "customer",
        "store_id": store,
        "order_status": "PAID",
        "currency": "EUR",
        "gross_amount": Decimal(gross),
        "discount_amount": Decimal("1.00"),
        "bronze_date": landed,
        "bronze_hour": 13,
    }


def feeds(spark, orders: list[dict]) -> dict:
    """The five feeds, with ``orders`` and nothing else."""
    empty = {d: tables.read_feed(spark, data_root("sf0.001"), d) for d in tables.DATASETS}
    frames = {d: spark.createDataFrame([], frame.schema) for d, frame in empty.items()}
    return frames | {"orders": spark.createDataFrame(orders, empty["orders"].schema)}


def spoil(folder: str) -> None:
    """Add a file that no reader can open, made up for the test, to a folder that must not be read."""
    Path(folder.removeprefix("file:"), "spoilt.parquet").write_text("not a table")


def test_a_split_feed_is_read_day_by_day(spark):
    landed = [paid("a", MAY_1, MAY_1, "11.00"), *[paid("b", MAY_1, MAY_9, "21.00")] * 2, paid("c", MAY_1, MAY_10, "31.00")]
    feed = feeds(spark, landed)["orders"]
    split = bronze.split_by_day(feed, [MAY_9, MAY_10])
    assert split.schema == feed.schema
    assert sorted(r["event_id"] for r in split.collect()) == ["b", "b", "c"]
    spoil(next(f for f in split.inputFiles() if f"bronze_date={MAY_10}" in f).replace("file://", "").rsplit("/", 1)[0])
    assert split.filter(split.bronze_date == MAY_9).collect() == feed.filter(feed.bronze_date == MAY_9).collect()


def test_late_rows_are_added_to_their_date_without_rewriting_it(spark, workdir):
    def files() -> set[str]:
        return {f for f in spark.read.parquet(workdir).filter(f"day = '{MAY_1}'").inputFiles() if str(MAY_1) in f}

    def upsert(rows: list[tuple]) -> None:
        source = spark.createDataFrame(rows, "id string, seq int, day date")
        sv.merge.upsert(spark, source, workdir, ["id"], ["seq"], "day", source.schema)

    upsert([("a", 1, MAY_1), ("b", 1, MAY_9)])
    before = files()
    upsert([("late", 1, MAY_1), ("b", 2, MAY_10)])
    assert before < files()
    upsert([("late", 1, MAY_1), ("a", 0, MAY_9)])
    rows = spark.read.schema("id string, seq int, day date").parquet(workdir).collect()
    assert sorted(map(tuple, rows)) == [("a", 1, MAY_1), ("b", 2, MAY_10), ("late", 1, MAY_1)]


def test_a_mart_gains_a_column_and_keeps_a_removed_one(spark, workdir):
    day = "day date"
    old = spark.createDataFrame([("x", "gone", MAY_1), ("y", "kept", MAY_1), ("z", "far", MAY_9)], f"id string, removed string, {day}")
    m.write_mart(old, workdir, "day")
    new = spark.createDataFrame([("x", "fresh", MAY_10)], f"id string, added string, {day}")
    m.refresh_mart(spark, workdir, new, ["id"], partition_col="day")
    new = spark.createDataFrame([("z", "later", MAY_10)], f"id string, added string, {day}")
    m.refresh_mart(spark, workdir, new, ["id"], partition_col="day")
    rows = m.read_mart(spark, workdir, f"id string, removed string, added string, {day}").collect()
    assert {tuple(r) for r in rows} == {("x", None, "fresh", MAY_10), ("y", "kept", None, MAY_1), ("z", None, "later", MAY_10)}
