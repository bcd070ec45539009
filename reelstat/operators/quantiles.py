"""Exact quantiles by linear interpolation at position (n - 1) p of the sorted values.

``F.percentile`` is exact but keeps one counter per distinct value, so it is used only on bounded
domains such as star ratings. ``exact_quantiles`` takes any number of numeric columns of any size in two scans.
The first makes a KLL sketch of each column, which gives a narrow range around every wanted value. The second
counts the values inside these ranges one by one, and all others only as below, between or above them. What is
left to search is about a hundredth of the column's values, and smaller with every further look.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import literal_table
from reelstat.session import saved

BUCKETS = 4096
SKETCH_SIZE = 4000  # ranks are then off by about 0.1% of the rows
MARGINS = [0.005, 1.0]  # how far ranges reach beyond a wanted rank; all values if the first was too narrow


def sketch(column: str) -> Column:
    """An aggregate that summarises a numeric column for ``quantiles_from``."""
    return F.kll_sketch_agg_double(F.col(column).cast("double"), F.lit(SKETCH_SIZE))


def _ranges(sketches: dict[str, tuple], wanted: dict[str, list[int]], margin: float, spark) -> dict[str, list[tuple[float, float]]]:
    """For each column, separate ranges of values around its wanted ranks."""
    edges = []
    for name, ranks in wanted.items():
        _, n, low, high = sketches[name]
        edges += [(name, max(0.0, r / n - margin), min(1.0, (r + 1) / n + margin), low, high) for r in ranks]
    one = spark.range(1).select(*[F.lit(bytes(sketches[c][0])).alias(c) for c in wanted])
    values = one.select(*[F.kll_sketch_get_quantile_double(c, F.lit(p)) for c, a, b, *_ in edges for p in (a, b)]).first()
    out: dict[str, list[tuple[float, float]]] = {}
    for (name, a, b, low, high), *around in zip(edges, values[::2], values[1::2]):
        start, end = around[0] if a > 0 else low, around[1] if b < 1 else high
        ranges = out.setdefault(name, [])
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((start, end))
    return out


def _search(near: DataFrame, wanted: dict[tuple[str, int], tuple[int, int, float, float]]) -> dict[tuple[str, int], float]:
    """The values at (column, rank), each with its zone, its rank in there, and the zone's range.

    ``near`` has c, zone, v and n. Every round counts values per bucket of all open ranges at once.
    """
    found, state = {}, {k: (zone, r, a, b) for k, (zone, r, a, b) in wanted.items()}
    while state:
        table = literal_table(near.sparkSession, [(c, rank, zone, a, b) for (c, rank), (zone, _, a, b) in state.items()],
                              "c string, rank bigint, zone int, a double, b double")
        share = F.coalesce((F.col("v") - F.col("a")) / F.nullif(F.col("b") - F.col("a"), F.lit(0.0)), F.lit(0.0))
        # one row for each wanted value: a broadcast of proven small size
        rows = (near.join(F.broadcast(table), ["c", "zone"]).where("v between a and b")
                .groupBy("c", "rank", F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1)).alias("bucket"))
                .agg(F.sum("n").alias("n"), F.min("v").alias("a"), F.max("v").alias("b")).orderBy("bucket").collect())
        for row in rows:
            key = (row["c"], row["rank"])
            if key not in state:
                continue
            zone, r, *_ = state[key]
            if r >= row["n"]:
                state[key] = (zone, r - row["n"], 0.0, 0.0)
            elif row["a"] == row["b"]:
                found[key] = row["a"]
                del state[key]
            else:
                found[key] = (zone, r, row["a"], row["b"])
                del state[key]
        state = {k: found.pop(k) for k in [k for k, v in found.items() if isinstance(v, tuple)]}
    return found


def quantiles_from(df: DataFrame, sketches: dict[str, tuple], probs: list[float]) -> dict[str, dict[float, float | None]]:
    """Exact quantiles of the columns named in ``sketches``: (sketch, number of values, least, greatest) of each."""
    out = {c: dict.fromkeys(probs) for c in sketches}
    places = {c: {p: (n - 1) * p for p in probs} for c, (_, n, *_) in sketches.items() if n}
    wanted = {c: sorted({r for x in at.values() for r in (math.floor(x), math.ceil(x))}) for c, at in places.items()}
    if not wanted:
        return out
    for margin in MARGINS:
        ranges = _ranges(sketches, wanted, margin, df.sparkSession)
        # zone 2i + 1 is range i, even zones lie between ranges and keep no values
        parts = []
        for c, found in ranges.items():
            v, zone = F.col(c).cast("double"), F.lit(2 * len(found))
            for i, (a, b) in reversed(list(enumerate(found))):
                zone = F.when(v < a, 2 * i).when(v <= b, 2 * i + 1).otherwise(zone)
            parts.append(F.when(v.isNotNull(), F.struct(F.lit(c).alias("c"), zone.alias("zone"), F.when(zone % 2 == 1, v).alias("v"))))
        near = saved(df.select(F.inline(F.array(*parts))).where("c is not null").groupBy("c", "zone", "v")
                     .agg(F.count(F.lit(1)).alias("n")), "values-in-range")
        sizes = {(r["c"], r["zone"]): r["n"] for r in near.groupBy("c", "zone").agg(F.sum("n").alias("n")).collect()}
        open_ranks = {}
        for c, ranks in wanted.items():
            below = 0
            for zone in range(2 * len(ranges[c]) + 1):
                n = sizes.get((c, zone), 0)
                if zone % 2:
                    open_ranks |= {(c, r): (zone, r - below, *ranges[c][zone // 2]) for r in ranks if below <= r < below + n}
                below += n
        if len(open_ranks) == sum(map(len, wanted.values())):
            break
    values = _search(near, open_ranks)
    for c, at in places.items():
        for p, x in at.items():
            a, b = values[c, math.floor(x)], values[c, math.ceil(x)]
            out[c][p] = a + (x - math.floor(x)) * (b - a)
    return out


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, dict[float, float | None]]:
    """Exact quantiles of numeric columns (nulls ignored): for each column, the value of every p, or None without rows."""
    row = df.agg(*[e.alias(f"{i}{name}") for i, c in enumerate(columns) for name, e in (
        ("s", sketch(c)), ("n", F.count(c)), ("a", F.min(c).cast("double")), ("b", F.max(c).cast("double")))]).first()
    return quantiles_from(df, {c: tuple(row[f"{i}{name}"] for name in "snab") for i, c in enumerate(columns)}, probs)
