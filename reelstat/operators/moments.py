"""Centre, spread and shape statistics.

Skewness is ``m3 / m2^1.5`` and kurtosis ``m4 / m2^2`` (3 for a normal), with ``mk`` the
k-th central moment divided by n; Spark's ``skewness`` already is that, and its ``kurtosis``
is the excess form, so 3 is added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shape_columns(value: str, prefix: str = "") -> list[Column]:
    v = F.col(value)
    return [
        F.avg(v).alias(f"{prefix}mean"),
        F.stddev_samp(v).alias(f"{prefix}sd"),
        F.skewness(v).alias(f"{prefix}skewness"),
        (F.kurtosis(v) + F.lit(3.0)).alias(f"{prefix}kurtosis"),
    ]


def first_seen_mode(df: DataFrame, value: str, order: str) -> DataFrame:
    """One row with ``mode``: the most frequent value, ties to the earliest ``order``.

    Counting is a partial aggregate per distinct value; only that small table is reduced.
    """
    per_value = (df.where(F.col(value).isNotNull())
                 .groupBy(value).agg(F.count("*").alias("_n"), F.min(order).alias("_first")))
    return per_value.agg(
        F.min_by(F.col(value), F.struct((-F.col("_n")).alias("a"), F.col("_first").alias("b"))).alias("mode"))
