"""Work folders come from the session; broadcasts stay behind their size check."""

from feedkeeper import storage
from feedkeeper.sources.bronze import small_side


def test_work_folders_live_under_the_sessions_shared_folder(spark):
    root = storage.checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    first, second = storage.new_run_dir(spark, "x"), storage.new_run_dir(spark, "x")
    assert first.startswith(root + "/") and first != second


def test_small_side_broadcasts_only_within_its_limit(spark):
    frame = spark.range(3)
    within = small_side(frame, max_rows=5)._jdf.queryExecution().analyzed().toString()
    beyond = small_side(frame, max_rows=2)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in within.lower()
    assert "broadcast" not in beyond.lower()
