"""Fast approximate statistics with stated error bounds.

All of these run as one pass of partial aggregation with bounded state per task: HyperLogLog++
for distinct counts, Greenwald-Khanna summaries for percentiles, and a frequent-items pass
with one counter slot per 1/support for heavy movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.plans.common import load, rated

# HyperLogLog++ precision 15 (about 0.57% standard error): the 2% bound is about 3.5 sigma,
# at a third of the cost of precision 16.
DISTINCT_RSD = 0.008
QUANTILE_ACCURACY = 10000     # rank error about 1 / 10000 of n
RATING_PROBS = [0.25, 0.5, 0.75]
TS_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
HEAVY_SHARE = 0.01
CANDIDATE_SUPPORT = 0.009


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users and movies among rated rows."""
    ratings, _ = load(spark, data_dir)
    return rated(ratings).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("n_users_est"),
        F.approx_count_distinct("movie_id", DISTINCT_RSD).cast("long").alias("n_movies_est"))


def _approx_percentiles(df: DataFrame, column: str, probs: list[float], out_type: str) -> DataFrame:
    q = df.agg(F.percentile_approx(column, probs, QUANTILE_ACCURACY).alias("q"))
    pairs = F.array(*[F.struct(F.lit(p).alias("p"), F.col("q")[i].cast(out_type).alias("value"))
                      for i, p in enumerate(probs)])
    return q.select(F.inline(pairs))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of all ratings (rank error well inside 1%)."""
    ratings, _ = load(spark, data_dir)
    return _approx_percentiles(rated(ratings), "rating", RATING_PROBS, "double")


def approx_ts_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of rating time for capacity and retention planning."""
    ratings, _ = load(spark, data_dir)
    return _approx_percentiles(ratings.where(F.col("ts").isNotNull()), "ts", TS_PROBS, "bigint")


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least 1% of rated rows.

    A frequent-items pass (bounded counters) proposes at most 1/0.009 candidates, whose
    rows are then counted exactly in a second pass that filters to those ids only.
    """
    ratings, _ = load(spark, data_dir)
    rows = rated(ratings).select("movie_id")
    found = rows.stat.freqItems(["movie_id"], CANDIDATE_SUPPORT).collect()[0][0]
    candidates = [int(m) for m in (found or []) if m is not None]
    total = rows.count()
    if not candidates:
        return spark.createDataFrame([], "movie_id bigint, n_est bigint")
    counts = rows.where(F.col("movie_id").isin(candidates)).groupBy("movie_id").agg(F.count("*").alias("n_est"))
    return counts.where(F.col("n_est") >= F.lit(HEAVY_SHARE * total))
