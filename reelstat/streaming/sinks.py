"""Idempotent sinks for ``foreachBatch``.

Structured Streaming re-runs a micro-batch with the same id and the same input after a
failure, so writing each batch to its own folder with overwrite makes every output
exactly-once: a replay replaces what the failed attempt wrote. Versioned tables (a full
snapshot per batch) give readers the latest complete version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table_dir/batch=<id>`` (replays overwrite)."""
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    jpath, fs = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(
                os.path.join(table_dir, name, "_SUCCESS"))):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All committed batches of an append table."""
    batches = committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    paths = [os.path.join(table_dir, f"batch={b}") for b in batches]
    return spark.read.schema(schema).parquet(*paths)


def without_written(batch: DataFrame, table_dir: str, schema: str, batch_id: int, key: list[str]) -> DataFrame:
    """The rows of a micro-batch whose key no earlier batch has written.

    Batches from ``batch_id`` on are left out of the comparison, since a replay replaces them.
    """
    spark = batch.sparkSession
    older = [os.path.join(table_dir, f"batch={b}") for b in committed_batches(spark, table_dir) if b < batch_id]
    if not older:
        return batch
    return batch.join(spark.read.schema(schema).parquet(*older).select(*key), key, "left_anti")


def read_latest(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest committed snapshot of a versioned table."""
    batches = committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(table_dir, f"batch={batches[-1]}"))


def latest_before(spark: SparkSession, table_dir: str, batch_id: int) -> int | None:
    older = [b for b in committed_batches(spark, table_dir) if b < batch_id]
    return older[-1] if older else None
