"""Spark session helpers.

All time logic in the library is computed from epoch seconds with arithmetic that does not
depend on the session time zone, but the session is still pinned to UTC so that timestamps
shown to users read the same everywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "reelstat",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    AQE stays on so that joins against small aggregates become broadcasts only when their
    measured size allows, and skewed shuffle partitions (the blockbuster movie, the
    heaviest users) are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local-mode session
    without the setting gets a private folder, so that tests and laptops still work.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running reelstat jobs")
    path = tempfile.mkdtemp(prefix="reelstat-ckpt-")
    sc.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables of one job run, under the checkpoint folder."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or ensure_checkpoint_dir(spark)
    path = os.path.join(base, "reelstat-work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def saved(df, name: str, by: tuple[str, ...] = ()):
    """Write ``df`` as Parquet into the shared folder, with a folder for each value of ``by``, and read it back.

    Joins with the result start from measured file sizes: a small table is broadcast, and for a large
    one adaptive execution can split the partitions of hot keys, which it cannot do when one side of
    the join is still the output of an aggregate.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if by else df.sparkSession.read.parquet(path)


def saved_by_task(inputs: list[DataFrame], function, schema: str, name: str) -> DataFrame:
    """What ``function`` makes of the Arrow batches of each of ``inputs``, every one in a task of its own, saved.

    Inputs may overlap: they are parts of saved tables, which tasks read where they lie. A shuffle would write the
    rows that many tasks need once for each of them.
    """
    conf, key = inputs[0].sparkSession.conf, "spark.sql.unionOutputPartitioning"
    before = conf.get(key, None)
    conf.set(key, "false")  # or else a union of single partitions is a single partition
    try:
        return saved(reduce(DataFrame.unionAll, [rows.coalesce(1) for rows in inputs]).mapInArrow(function, schema), name)
    finally:
        conf.unset(key) if before is None else conf.set(key, before)


def finished(spark: SparkSession, path: str):
    """The table that ``written_once`` has finished below ``path``, or None."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    folder = jvm_path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for run in sorted(s.getPath().toString() for s in fs.listStatus(folder)) if fs.exists(folder) else []:
        if fs.exists(jvm_path(f"{run}/_SUCCESS")):
            return spark.read.parquet(run)
    return None


def written_once(spark: SparkSession, path: str, build):
    """The table that an earlier run finished below ``path``, or else what ``build()`` returns, written there.

    Every attempt has a folder of its own, ``path/run-<id>``. One that stopped part way is neither read
    nor deleted, so a restart removes nothing.
    """
    if (table := finished(spark, path)) is None:
        build().write.parquet(os.path.join(path, f"run-{uuid.uuid4().hex}"))
        table = finished(spark, path)
    return table


def checkpointed(df):
    """Eagerly checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
