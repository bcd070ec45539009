"""Shared inputs of the analyses: the rated rows and the parsed catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import title_year
from reelstat.session import saved
from reelstat.sources.tables import read_movies, read_ratings


def rated(ratings: DataFrame) -> DataFrame:
    """Rating-log rows with a rating (repeated content included)."""
    return ratings.where(F.col("rating").isNotNull())


def movie_years(movies: DataFrame) -> DataFrame:
    """The catalogue with its production year, parsed once per movie (not per rating)."""
    return movies.select("movie_id", "title", "genres", title_year("title").alias("prod_year"))


def publish(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a result table to ``out_dir``, which must not exist yet, and return the written table.

    Without ``out_dir`` the table goes to a new folder below the shared checkpoint folder.
    """
    if out_dir is None:
        return saved(df, name)
    df.write.parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir)


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_ratings(spark, data_dir), read_movies(spark, data_dir)
