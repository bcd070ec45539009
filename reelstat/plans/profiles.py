"""Column and split profiles: types, counts, extremes, exact quartiles and means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.quantiles import quantiles_from, sketch
from reelstat.plans.common import load
from reelstat.plans.model import split_rows
from reelstat.session import saved

PROFILE_SCHEMA = ("column_name string, spark_type string, n_non_null bigint, n_null bigint, n_distinct bigint, "
                  "min double, q1 double, median double, mean double, q3 double, max double")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type name, null counts, distinct count, min/quartiles/mean/max.

    Counts, extremes, means and a sketch of every column come from one scan, and the exact quartiles from a
    second one. Distinct values are counted column by column, which never multiplies the rows.
    """
    aggs = []
    for c in df.columns:
        v = F.col(c)
        aggs += [F.count(v).alias(f"{c}__nn"), F.count_if(v.isNull()).alias(f"{c}__null"),
                 F.min(v).cast("double").alias(f"{c}__min"), F.max(v).cast("double").alias(f"{c}__max"),
                 F.avg(v).alias(f"{c}__mean"), sketch(c).alias(f"{c}__sketch")]
    head = df.agg(*aggs).collect()[0]
    quartiles = quantiles_from(df, {c: tuple(head[f"{c}__{name}"] for name in ("sketch", "nn", "min", "max")) for c in df.columns},
                               [0.25, 0.5, 0.75])
    rows = []
    for field in df.schema.fields:
        c = field.name
        q = quartiles[c]
        rows.append((c, field.dataType.typeName(), int(head[f"{c}__nn"]), int(head[f"{c}__null"]),
                     df.where(F.col(c).isNotNull()).select(c).distinct().count(), head[f"{c}__min"], q[0.25], q[0.5],
                     head[f"{c}__mean"], q[0.75], head[f"{c}__max"]))
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)


def profile_ratings_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the whole rating log."""
    ratings, _ = load(spark, data_dir)
    return profile_columns(ratings)


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, movies and the rating summary of the train and validation sets."""
    ratings, _ = load(spark, data_dir)
    side = F.when(F.col("is_validation"), F.lit("validation")).otherwise(F.lit("train")).alias("side")
    split = saved(split_rows(ratings).select(side, "user_id", "movie_id", "rating"), "split")

    def distinct(key: str, name: str) -> DataFrame:
        return split.select("side", key).distinct().groupBy("side").agg(F.count("*").alias(name))

    # Ratings have a small value domain, so exact percentiles keep a tiny per-value map.
    prof = split.groupBy("side").agg(
        F.count("*").alias("n_rows"), F.min("rating").alias("min"),
        F.percentile("rating", [0.25, 0.5, 0.75]).alias("q"), F.avg("rating").alias("mean"),
        F.max("rating").alias("max"))
    prof = prof.join(distinct("user_id", "n_users"), "side").join(distinct("movie_id", "n_movies"), "side")
    return prof.select("side", "n_rows", "n_users", "n_movies", "min", F.col("q")[0].alias("q1"),
                       F.col("q")[1].alias("median"), "mean", F.col("q")[2].alias("q3"), "max")
