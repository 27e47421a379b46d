"""Properties of the silver path and the incremental marts."""

from datetime import date, datetime

from pyspark.sql import functions as F

from feedkeeper.jobs import marts as jm
from feedkeeper.plans import silver as sv
from tests.support import data_root
from tests.test_pipeline_cases import FEED_SCHEMA, ORDERS_V1, order


def test_batch_order_does_not_matter_when_sequences_differ(spark, workdir):
    # Made-up deliveries: three events, each delivered in several batches with distinct ingested_at.
    rows = [
        order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:01", "o1", "c1", "a@b", "S", "CREATED", "10.00", "0.00", day=date(2026, 1, 1)),
        order("e1", "2026-01-01 10:00:00", "2026-01-02 09:00:00", "o1", "c1", "a@b", "S", "PAID", "10.00", "0.00", day=date(2026, 1, 2)),
        order("e1", "2026-01-01 10:00:00", "2026-01-01 11:00:00", "o1", "c1", "a@b", "S", "FULFILLED", "10.00", "0.00", day=date(2026, 1, 3)),
        order("e2", "2026-01-02 08:00:00", "2026-01-02 08:00:01", "o2", "c2", None, "S", "PAID", "5.00", "1.00", day=date(2026, 1, 2)),
        order("e2", "2026-01-03 08:00:00", "2026-01-03 08:00:02", "o2", "c2", None, "S", "RETURNED", "5.00", "1.00", day=date(2026, 1, 3)),
        order("e3", "2026-01-03 12:00:00", "2026-01-03 12:00:05", "o3", "c3", "x@y", "T", "PAID", "7.50", "0.50", day=date(2026, 1, 3)),
    ]
    frame = spark.createDataFrame(rows, FEED_SCHEMA)
    days = sorted({r[11] for r in rows})
    results = []
    for name, ordering in (("forward", days), ("backward", list(reversed(days)))):
        for day in ordering:
            batch = frame.filter(F.col("bronze_date") == F.lit(day))
            sv.publish(spark, batch, ORDERS_V1, f"{workdir}/{name}/s", f"{workdir}/{name}/q")
        results.append(sorted(map(tuple, sv.read_silver(spark, f"{workdir}/{name}/s", ORDERS_V1).collect())))
    assert results[0] == results[1]
    statuses = {r[0]: r[7] for r in results[0]}
    assert statuses == {"e1": "PAID", "e2": "RETURNED", "e3": "PAID"}


def test_incremental_refresh_equals_full_rebuild_inside_the_lookback(spark):
    root = data_root("sf0.01")
    refreshed = jm.fct_daily_sales_incremental(spark, root)
    full = jm.daily_sales(spark, root, jm.STATE_2_AS_OF, before=jm.STATE_2_AS_OF)
    cutoff = date(2026, 4, 24)
    cols = [c for c in refreshed.columns if c != "refreshed_at"]

    def window(frame):
        return sorted(map(tuple, frame.filter(F.col("order_date") >= F.lit(cutoff)).select(*cols).collect()), key=repr)

    assert window(refreshed) == window(full)
    assert window(refreshed)


def test_minute_boundaries_against_brute_force(spark):
    import random
    from datetime import timedelta

    from feedkeeper.functions.scalars import minute_boundaries

    rng = random.Random(7)
    base = datetime(2026, 4, 1)
    pairs = []
    for _ in range(500):
        a = base + timedelta(seconds=rng.randint(0, 86400 * 3), microseconds=rng.randint(0, 999999))
        b = a + timedelta(seconds=rng.randint(-7200, 7200), microseconds=rng.randint(-999999, 999999))
        pairs.append((a, b))
    frame = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    got = [r[0] for r in frame.select(minute_boundaries(F.col("a"), F.col("b"))).collect()]

    def floor_minute(t):
        return t.replace(second=0, microsecond=0)

    expected = [int((floor_minute(b) - floor_minute(a)).total_seconds() // 60) for a, b in pairs]
    assert got == expected
