"""Top-k reports and dense global ranks.

``top_k`` keeps k rows with ``TakeOrderedAndProject`` (each task keeps its k best, so no
full sort is shuffled). ``global_rank`` numbers every row of a large table without a
single-partition window: the table is range-partitioned and sorted, each partition's row
count becomes an offset, and a row's rank is its partition offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import checkpointed


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank_col`` = 1..k.

    ``order`` must end in a unique key so ties break deterministically.
    """
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def small_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Rank the rows of a small aggregate (bounded by a value domain, e.g. years)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n under ``order`` (which must be a total order).

    The sort is distributed: ``repartitionByRange`` samples split points, every partition is
    sorted locally, and a tiny per-partition count table gives each partition its offset.
    The sorted table is checkpointed so both passes see the same partitions.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = checkpointed(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # One row per partition: a broadcast of bounded size.
    ranked = ordered.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)) \
        .drop("_pid", "_mid", "_offset", "_first")
