"""Skew profiles, distinct estimates, alarms, compaction and plan shape.

Inputs are small tables built here (keys and monitoring samples made up for
the tests); each approximate operator is checked against a brute-force count
of the same rows.
"""

from collections import Counter

from pyspark.sql import functions as F

from feedkeeper.operators import profile
from feedkeeper.operators.compaction import compact, file_stats
from feedkeeper.plans import silver as sv
from feedkeeper import tables
from tests.support import data_root


def skewed_keys(n: int = 20000):
    """A third of the rows on one key, a few warm keys, a long tail, and nulls."""
    keys = []
    for i in range(n):
        if i % 3 == 0:
            keys.append("HOT")
        elif i % 10 == 1:
            keys.append(f"WARM-{i % 4}")
        elif i % 97 == 5:
            keys.append(None)
        else:
            keys.append(f"K-{i % 1500}")
    return keys


def test_heavy_hitters_meet_the_error_bound(spark):
    keys = skewed_keys()
    df = spark.createDataFrame([(k,) for k in keys], "sku string").repartition(6)
    n = len(keys)
    truth = Counter(k for k in keys if k is not None)
    got = {r["sku"]: r for r in profile.heavy_hitter_shares(df, "sku").collect()}
    for key, count in truth.items():
        if count / n >= 0.02:
            assert key in got
        if count / n < 0.01:
            assert key not in got
    for key, r in got.items():
        assert abs(r["estimated_rows"] - truth[key]) <= 0.001 * n
    assert None not in got


def test_top_k_shares_rank_and_ties(spark):
    rows = [("b",)] * 3 + [("a",)] * 3 + [("c",)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "sku string")
    got = [tuple(r) for r in profile.top_k_shares(df, "sku", 2).collect()]
    assert got == [(1, "a", 3, 3 / 12), (2, "b", 3, 3 / 12)]


def test_approximate_distinct_is_within_five_percent(spark):
    from feedkeeper.jobs.marts import approx_daily_order_count, stg_orders

    root = data_root("sf0.01")
    approx = {(r[0], r[1]): r[2] for r in approx_daily_order_count(spark, root).collect()}
    exact = (
        stg_orders(spark, root)
        .filter(F.col("order_status").isin("PAID", "FULFILLED", "RETURNED"))
        .groupBy("order_date", "store_id")
        .agg(F.count_distinct("order_id"))
        .collect()
    )
    assert len(exact) == len(approx)
    for d, s, n in exact:
        assert abs(approx[(d, s)] - n) <= 0.05 * n


def test_compaction_keeps_rows_and_reduces_files(spark, workdir):
    root = data_root("sf0.001")
    contract = tables.contract(spark, root, "inventory_movements:v1")
    silver = sv.silver_frame(tables.read_feed(spark, root, "inventory_movements"), contract)
    path = f"{workdir}/silver"
    silver.repartition(24).write.partitionBy("event_date").parquet(path)
    before = sorted(map(tuple, spark.read.schema(contract.silver_schema()).parquet(path).collect()))
    schema = contract.silver_schema()
    crowded = {r[0] for r in file_stats(spark, path, schema, "event_date").filter("files > 8").collect()}
    compact(spark, path, schema, "event_date", max_files=8)
    after_stats = {r[0]: r[1] for r in file_stats(spark, path, schema, "event_date").collect()}
    assert all(after_stats[p] == 1 for p in crowded)
    after = sorted(map(tuple, spark.read.schema(schema).parquet(path).collect()))
    assert before == after


def test_silver_plan_has_no_python_and_one_shuffle_for_dedup(spark):
    root = data_root("sf0.001")
    contract = tables.contract(spark, root, "orders:v1")
    plan = sv.silver_frame(tables.read_feed(spark, root, "orders"), contract)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_day_scan_pushes_the_partition_filter(spark):
    from feedkeeper.jobs.sources import scan_bronze_partition

    plan = scan_bronze_partition(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(bronze_date), EqualTo(bronze_date," in plan


def test_partition_file_stats_match_the_listing(spark, workdir):
    import os

    root = data_root("sf0.001")
    contract = tables.contract(spark, root, "inventory_movements:v1")
    path = f"{workdir}/silver"
    sv.silver_frame(tables.read_feed(spark, root, "inventory_movements"), contract).repartition(3).write.partitionBy(
        "event_date"
    ).parquet(path)
    local = path.replace("file:", "")
    listed = {}
    for folder, _, names in os.walk(local):
        files = [n for n in names if n.endswith(".parquet")]
        if files:
            day = os.path.basename(folder).split("=", 1)[1]
            listed[day] = (len(files), sum(os.path.getsize(os.path.join(folder, n)) for n in files))
    stats = {str(r[0]): (r[1], r[2]) for r in file_stats(spark, path, contract.silver_schema(), "event_date").collect()}
    assert stats == listed
