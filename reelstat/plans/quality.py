"""Data-quality jobs over the rating log: check counts, redelivery removal, unknown ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import on_rating_grid
from reelstat.plans.common import load, publish

CONTENT = ["user_id", "movie_id", "rating", "ts"]
# Epoch seconds of 1995-01-01 and 2010-01-01 UTC: the expected span of rating times.
SPAN_START, SPAN_END = 788918400, 1262304000

ROW_CHECKS = ["rows", "null_rating", "rating_off_grid", "null_ts", "ts_outside_1995_2009"]
ALL_CHECKS = ROW_CHECKS + ["repeated_content", "repeated_pair", "unknown_movie"]


def row_check_counts(ratings: DataFrame) -> DataFrame:
    """The five row-local checks in one pass: (check_name, n_rows)."""
    r, ts = F.col("rating"), F.col("ts")
    counts = ratings.agg(
        F.count("*").alias("rows"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(r.isNotNull() & ~on_rating_grid(r)).alias("rating_off_grid"),
        F.count_if(ts.isNull()).alias("null_ts"),
        F.count_if(ts.isNotNull() & ((ts < SPAN_START) | (ts >= SPAN_END))).alias("ts_outside_1995_2009"))
    stacked = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("n_rows"))
                        for c in ROW_CHECKS])
    return counts.select(F.inline(stacked))


def _repeats(ratings: DataFrame, keys: list[str], name: str) -> DataFrame:
    # Rows that repeat an earlier row: group size minus one, summed. Nulls group together.
    return (ratings.groupBy(*keys).agg(F.count("*").alias("c"))
            .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("n_rows"))
            .select(F.lit(name).alias("check_name"), "n_rows"))


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    unknown = (ratings.select("movie_id").join(movies.select("movie_id"), "movie_id", "left_anti")
               .agg(F.count("*").cast("long").alias("n_rows"))
               .select(F.lit("unknown_movie").alias("check_name"), "n_rows"))
    return (row_check_counts(ratings)
            .unionByName(_repeats(ratings, CONTENT, "repeated_content"))
            .unionByName(_repeats(ratings, ["user_id", "movie_id"], "repeated_pair"))
            .unionByName(unknown))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of the eight checks of the rating log (0 when none)."""
    return quality_report(*load(spark, data_dir))


def dedupe(ratings: DataFrame) -> DataFrame:
    """First delivery (smallest row_id) of each identical rating; nulls compare equal.

    The group key is the whole content, so the aggregate has no hot key beyond the
    redeliveries themselves and partial aggregation keeps the shuffle small.
    """
    return ratings.groupBy(*CONTENT).agg(F.min("row_id").alias("row_id")) \
        .select("row_id", *CONTENT)


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log without redelivered copies; re-ratings stay."""
    ratings, _ = load(spark, data_dir)
    return dedupe(ratings)


def unknown_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids used by ratings but absent from the catalogue, with their usage."""
    ratings, movies = load(spark, data_dir)
    missing = ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
    return missing.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.min("row_id").alias("first_row_id"))


def denormalise(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return ratings.join(movies.select("movie_id", "title", "genres"), "movie_id", "left") \
        .select("row_id", "user_id", "movie_id", "rating", "ts", "title", "genres")


def denormalise_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A table of every rating row with its movie's title and genres (null when not catalogued)."""
    return publish(denormalise(*load(spark, data_dir)), "rating-titles", out_dir)
