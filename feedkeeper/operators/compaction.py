"""Compaction of partitioned Parquet tables with too many small files.

File counts and sizes come from Spark's file listing, so no row is read of partitions that stay
as they are. Only
partitions over the file limit are rewritten, with dynamic partition
overwrite: each partition's new files are swapped in at job commit, so a
partition changes only after its replacement is complete.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.operators.merge import isin_with_null

TARGET_FILE_BYTES = 384 * 1024 * 1024  # middle of the 256-512 MiB target


def file_stats(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """Per partition value: number of data files and their total bytes."""
    # This source opens a file only where its content is selected.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    if partition_col not in files.columns:
        files = files.withColumn(partition_col, F.lit(None))
    value = F.col(partition_col).cast(schema[partition_col].dataType).alias(partition_col)
    return files.groupBy(value).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def compact(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_col: str,
    max_files: int = 8,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[tuple]:
    """Rewrite partitions holding more than ``max_files`` files into files near ``target_bytes``.

    Rows and their partitions are unchanged. Returns (partition, old files, new files).
    """
    stats = file_stats(spark, path, schema, partition_col).filter(F.col("files") > max_files).collect()
    if not stats:
        return []
    plan = {r[partition_col]: max(1, math.ceil(r["bytes"] / target_bytes)) for r in stats}
    table = spark.read.schema(schema).parquet(path)
    chosen = table.filter(isin_with_null(F.col(partition_col), list(plan)))
    buckets = F.lit(1)
    for value, n in plan.items():
        if n > 1:
            buckets = F.when(F.col(partition_col) == F.lit(value), F.lit(n)).otherwise(buckets)
    salted = chosen.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in schema.names]), buckets))
    (
        salted.repartition(F.col(partition_col), F.col("_bucket"))
        .drop("_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return [(r[partition_col], r["files"], plan[r[partition_col]]) for r in stats]
