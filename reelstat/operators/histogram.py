"""Equal-width histograms whose bins are centred on multiples of the width.

For ``b`` bins over values in [lo, hi] the width is ``w = (hi - lo) / (b - 1)``. Bin ``j``
has centre ``j * w`` and covers ``(j*w - w/2, j*w + w/2]``; the lowest bin also holds its
left edge. A tiny relative fuzz keeps values that sit on an edge in the lower bin despite
rounding. Every bin from the one holding lo to the one holding hi is returned, empty ones
with 0. A constant column gives one bin (``bin`` 0, centre lo).

Only lo and hi reach the driver; counting is a partial aggregate on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_FUZZ = 1e-8


def bin_layout(lo: float, hi: float, bins: int):
    """(width, first bin, last bin) for ``bins`` bins over [lo, hi]; width None if lo == hi."""
    if hi == lo or bins <= 1:
        return None, 0, 0
    w = (hi - lo) / (bins - 1)
    first = math.floor(lo / w - 0.5) + 1
    last = max(first, math.ceil(hi / w - 0.5 - EDGE_FUZZ))
    return w, first, last


def bin_index(value, w: float | None, first: int):
    if w is None:
        return F.lit(0).cast("long")
    raw = F.ceil(value / F.lit(w) - F.lit(0.5 + EDGE_FUZZ))
    return F.greatest(raw, F.lit(first)).cast("long")


def histogram(df: DataFrame, value_col: str, bins: int, count_col: str = "n") -> DataFrame:
    """Counts per bin of ``value_col`` (nulls ignored): columns bin, bin_center, n."""
    values = df.select(F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    row = values.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect()[0]
    spark = df.sparkSession
    if row["lo"] is None:
        return spark.createDataFrame([], f"bin bigint, bin_center double, {count_col} bigint")
    lo, hi = float(row["lo"]), float(row["hi"])
    w, first, last = bin_layout(lo, hi, bins)
    counts = values.groupBy(bin_index(F.col("_v"), w, first).alias("bin")).agg(F.count("*").alias("_n"))
    # The bin range has at most bins + 1 entries, so it is built on the driver.
    grid = spark.range(first, last + 1).withColumnRenamed("id", "bin")
    centre = F.lit(lo) if w is None else F.col("bin") * F.lit(w)
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", centre.alias("bin_center"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_col)))


def series_histograms(parts: list[tuple[str, DataFrame, str, int]]) -> DataFrame:
    """Union of named histograms: each part is (series name, frame, value column, bins)."""
    out = None
    for name, frame, column, bins in parts:
        h = histogram(frame, column, bins).select(F.lit(name).alias("series"), "bin", "bin_center", "n")
        out = h if out is None else out.unionByName(h)
    return out
