"""Latest-row selection and keyed upserts on partitioned Parquet tables.

Parquet has no row-level operations, so an upsert rewrites the partitions that
held replaced rows and those the new versions land in (an update may move a row to
another date). Partitions that only gain rows get further files. New
partition contents are swapped in with Spark's dynamic partition overwrite,
so a partition is replaced only after its new files are complete. The table
has a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper import storage


def latest_per_key(frame: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (descending columns first).

    ``row_number() == 1`` lets Spark insert a group limit on both sides of the
    shuffle, so at most one row per key and map task crosses the network, which
    also keeps a hot key from flooding one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return frame.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def desc_nulls_last(names: list[str]) -> list[Column]:
    return [F.col(n).desc_nulls_last() for n in names]


def write_partitioned(frame: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write a table partitioned by ``partition_by``, one task per partition value.

    ``rebalance`` lets adaptive execution split a large date into several files
    and pack small dates together, so file sizes follow the data rather than
    the upstream shuffle. ``overwrite`` replaces the whole table, whatever
    partition overwrite mode the session sets.
    """
    (
        frame.hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partitions(frame: DataFrame, path: str, partition_col: str) -> None:
    """Swap in the partitions that ``frame`` holds, at job commit, after their old files have been read."""
    (
        frame.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _partition_text(value) -> str:
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def upsert(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    key: list[str],
    sequence: list[str],
    partition_col: str,
    schema: T.StructType,
    before: Callable[[DataFrame, list], None] | None = None,
) -> None:
    """Insert new keys and replace a target row when the source sequence is not older.

    ``source`` holds at most one row per key. A source row wins over the target
    row of its key when the sequences compare ``>=`` lexicographically, null being
    less than any value. Rows are never deleted.

    Only partitions with replaced rows, and those that the new versions move to, are read in
    full and rewritten. The rest of the target contributes its key, sequence and partition columns to the
    match. The new contents are written with dynamic
    partition overwrite, which swaps each partition in at job commit, after all
    reads of the old files are done; a partition whose rows all moved away is
    emptied explicitly. Other new rows are appended afterwards, so a repeated upsert finds
    either none of them or rows that it replaces. ``before`` gets the old rows and the partition values just
    before a rewrite; a table that is new has no rows.
    """
    src = source.select(*[F.col(f.name) for f in schema.fields])
    if not storage.has_data_files(spark, target_path):
        if before is not None:
            before(src.limit(0), [r[0] for r in src.select(partition_col).distinct().collect()])
        write_partitioned(src, target_path, [partition_col], mode="overwrite")
        return

    src, src_path = storage.staged(src, "upsert-source")
    target = spark.read.schema(schema).parquet(target_path)
    old_part = "_old_" + partition_col
    target_keys = near_keys(target.select(*dict.fromkeys([*key, *sequence, partition_col])), src, key).select(
        *key,
        *[F.col(s).alias("_t_" + s) for s in sequence],
        F.col(partition_col).alias(old_part),
        F.lit(True).alias("_hit"),
    )
    matched = src.join(target_keys, key, "left")
    # Read several times below: for the partition counts, then the writes.
    winners, winners_path = storage.staged(matched.filter(F.col("_hit").isNull() | _source_wins(sequence)), "upsert-winners")
    moves = winners.groupBy(F.col(partition_col).alias("new"), F.col(old_part).alias("old"), "_hit").count().collect()
    storage.remove_own(spark, src_path)
    new_parts = {r["new"] for r in moves}
    replaced: dict = {}
    for r in moves:
        if r["_hit"]:
            replaced[r["old"]] = replaced.get(r["old"], 0) + r["count"]
    rewritten = sorted(set(replaced) | {r["new"] for r in moves if r["_hit"]}, key=lambda v: (v is None, v))
    rows = winners.select(*[F.col(f.name) for f in schema.fields])
    if rewritten:
        old_rows = target.filter(isin_with_null(F.col(partition_col), rewritten))
        sizes = {r[0]: r[1] for r in old_rows.groupBy(partition_col).count().collect()}
        emptied = [p for p, n in replaced.items() if p not in new_parts and sizes.get(p, 0) == n]
        if before is not None:
            before(old_rows, rewritten)
        kept_old = without_keys(old_rows, winners.filter("_hit"), key)
        merged = kept_old.unionByName(rows.filter(isin_with_null(F.col(partition_col), rewritten)))
        replace_partitions(merged, target_path, partition_col)
        empty_partitions(spark, target_path, partition_col, emptied, schema)
    if new_parts - set(rewritten):
        added = rows.filter(~F.coalesce(isin_with_null(F.col(partition_col), rewritten), F.lit(False)))
        write_partitioned(added, target_path, [partition_col], mode="append")
    storage.remove_own(spark, winners_path)


def empty_partitions(spark: SparkSession, target_path: str, partition_col: str, values: list, schema: T.StructType) -> None:
    """Leave the given partitions of a table without rows."""
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
    for value in values:
        folder = f"{target_path}/{partition_col}={_partition_text(value)}"
        if storage.exists(spark, folder):
            spark.createDataFrame([], data_schema).coalesce(1).write.mode("overwrite").parquet(folder)


def _source_wins(sequence: list[str]) -> Column:
    """Lexicographic ``source >= target`` over the sequence columns; null is least."""
    result = F.lit(True)
    for s in reversed(sequence):
        src, tgt = F.col(s), F.col("_t_" + s)
        later = F.coalesce(src > tgt, src.isNotNull() & tgt.isNull())
        result = later | (src.eqNullSafe(tgt) & result)
    return result


def isin_with_null(col: Column, values: list) -> Column:
    non_null = [v for v in values if v is not None]
    cond = col.isin(*non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond


# Keys looked for become bits, 64 to a row of a table that all tasks get. It has so many rows at most.
KEY_WORDS = 1 << 20


def _looked_for(existing: DataFrame, keyed: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``existing`` with ``_found``: whether a row's key may occur in ``keyed``. Where it is not true, the key surely does not."""

    def place(columns: list[Column]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(64 * KEY_WORDS))

    def word(at: Column) -> Column:
        return F.shiftright(at, 6)

    bit = "cast(_at % 64 as int)"
    typed = [F.col(k).cast(existing.schema[k].dataType) for k in keys]
    words = (
        keyed.select(place(typed).alias("_at"))
        .groupBy(word(F.col("_at")).alias("_word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits"))
    )
    placed = existing.withColumn("_at", place([F.col(k) for k in keys])).withColumn("_word", word(F.col("_at")))
    return placed.join(F.broadcast(words), "_word", how).select(*existing.columns, F.expr(f"getbit(_bits, {bit}) = 1").alias("_found"))


def near_keys(existing: DataFrame, keyed: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of ``existing`` whose key occurs in ``keyed``, and few others.

    No row is shuffled, so a join that follows moves about as many rows of a large table as match.
    """
    return _looked_for(existing, keyed, keys, "inner").filter("_found").drop("_found")


def _join_keys(existing: DataFrame, keyed: DataFrame, keys: list[str], how: str) -> DataFrame:
    other = keyed.select(*[F.col(k).alias("_k_" + k) for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_k_" + k))
        cond = c if cond is None else cond & c
    return existing.join(other, cond, how)


def with_keys(existing: DataFrame, keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``existing`` whose key occurs in ``keyed`` (null-safe match)."""
    return _join_keys(near_keys(existing, keyed, keys), keyed, keys, "left_semi")


def without_keys(existing: DataFrame, keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``existing`` whose key does not occur in ``keyed`` (null-safe match)."""
    others = _looked_for(existing, keyed, keys, "left").filter("_found is not true").drop("_found")
    return others.unionByName(_join_keys(near_keys(existing, keyed, keys), keyed, keys, "left_anti"))


def delete_insert(existing: DataFrame, slice_: DataFrame, keys: list[str]) -> DataFrame:
    """Mart refresh: drop existing rows whose key is in the slice, then add the slice.

    Keys are compared null-safely, so a null key part matches a null key part.
    New slice columns are appended, null for the kept rows.
    """
    return without_keys(existing, slice_, keys).unionByName(slice_, allowMissingColumns=True)
