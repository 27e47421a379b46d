"""The JSON path returns exactly what the typed feeds hold (exact round trips)."""

from pyspark.sql import functions as F

from feedkeeper import tables
from feedkeeper.operators import profile
from feedkeeper.plans import silver as sv
from feedkeeper.sources import json_scan
from tests.support import data_root

ISO = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def as_lines(feed, contract, group_size: int = 1):
    """Each feed row as one JSON object per line, or ``group_size`` rows per JSON array."""
    body = F.to_json(F.struct(*[F.col(f.name) for f in contract.fields]), ISO)
    lines = feed.select(F.monotonically_increasing_id().alias("record_id"), "bronze_date", body.alias("payload"))
    if group_size == 1:
        return lines
    grouped = lines.groupBy((F.col("record_id") / group_size).cast("long").alias("record_id"), "bronze_date").agg(
        F.concat(F.lit("["), F.concat_ws(",", F.collect_list("payload")), F.lit("]")).alias("payload")
    )
    return grouped


def rows(frame, columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def test_objects_and_arrays_parse_back_to_the_typed_rows(spark):
    root = data_root("sf0.001")
    contract = tables.contract(spark, root, "orders:v1")
    feed = tables.read_feed(spark, root, "orders")
    names = contract.field_names
    expected = rows(feed, names)
    for size in (1, 3):
        parsed = json_scan.parse_lines(as_lines(feed, contract, size), contract)
        assert rows(parsed, names) == expected


def test_json_path_publishes_the_same_silver_as_the_typed_feed(spark, workdir):
    root = data_root("sf0.01")
    contract = tables.contract(spark, root, "orders:v1")
    feed = tables.read_feed(spark, root, "orders")
    parsed = json_scan.parse_lines(as_lines(feed, contract), contract, keep=("bronze_date",))
    sv.publish(spark, parsed, contract, f"{workdir}/json/s", f"{workdir}/json/q")
    sv.publish(spark, feed, contract, f"{workdir}/typed/s", f"{workdir}/typed/q")
    cols = contract.silver_columns()
    assert rows(sv.read_silver(spark, f"{workdir}/json/s", contract), cols) == rows(
        sv.read_silver(spark, f"{workdir}/typed/s", contract), cols
    )


def test_heavy_hitters_on_the_movement_feed_against_exact_counts(spark):
    feed = tables.read_feed(spark, data_root("sf0.1"), "inventory_movements")
    n = feed.count()
    exact = {r[0]: r[1] for r in feed.filter(F.col("sku").isNotNull()).groupBy("sku").count().collect()}
    got = {r["sku"]: r["estimated_rows"] for r in profile.heavy_hitter_shares(feed, "sku").collect()}
    assert {k for k, c in exact.items() if c / n >= 0.02} <= set(got)
    assert not {k for k in got if exact[k] / n < 0.01}
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
