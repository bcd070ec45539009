"""Seeded, rating-stratified hold-outs with exact per-stratum sizes, and cold-start repair.

Strata come from the exact 0/25/50/75/100% quantiles of the rating (linear interpolation).
Their distinct values b1 < ... < bk are break points: stratum 1 is [b1, b2], stratum j is
(bj, bj+1]. In a stratum of n rows the ``ceil(n * p)`` rows with the smallest md5 of
``'<seed>:<rep>:<key>'`` (ties by key) are held out, so a draw depends only on the row keys,
never on row order or partitioning.

A window ranking each stratum would put a quarter of the table in one task. Instead the rows are hashed
once, and only hashes small enough to be drawn are kept: their share is p plus a margin that chance
doesn't exceed. Among these the k-th smallest hash of every (repeat, stratum) is found by counting rows per
hash prefix, narrowing to the prefix that holds the k-th row, and repeating on the next hex digits until
few rows remain. The hold-out is then a comparison with that threshold, taken from a broadcast table of one
row per (repeat, stratum).

Several repeats are drawn in the same pass. Each row then carries one bit for every draw that holds it out.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import hold_out_hash, literal_table
from reelstat.session import saved

PREFIX_DIGITS = 3
LAST_ROWS = 200  # a prefix with so few rows is read as it is
QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def rating_breaks(df: DataFrame, value: str = "rating") -> list[float]:
    """Distinct exact quartile break points of ``value`` (a bounded-domain column)."""
    row = df.where(F.col(value).isNotNull()).agg(F.percentile(value, QUANTILES).alias("q")).collect()[0]
    if row["q"] is None:
        return []
    return sorted(set(float(x) for x in row["q"]))


def stratum_of(value: str, breaks: list[float]) -> Column:
    """Stratum number 1..k-1 of a value under the break points (1 when k <= 2)."""
    v = F.col(value)
    if len(breaks) <= 2:
        return F.lit(1)
    expr = None
    for j, b in enumerate(breaks[1:-1], start=1):
        expr = F.when(v <= F.lit(b), F.lit(j)) if expr is None else expr.when(v <= F.lit(b), F.lit(j))
    return expr.otherwise(F.lit(len(breaks) - 1))


def stratum_sizes(df: DataFrame, breaks: list[float], value: str = "rating") -> dict[int, int]:
    rows = df.groupBy(stratum_of(value, breaks).alias("_stratum")).count().collect()
    return {int(r["_stratum"]): int(r["count"]) for r in rows}


def _with_prefix(staged: DataFrame, targets: dict[tuple[int, int], str]) -> DataFrame:
    """Rows of the (rep, stratum) groups in ``targets`` whose hash starts with the group's
    prefix. A join with a small table instead of an OR of conditions, so each row's hash
    is computed once (a pushed-down OR would repeat it per condition)."""
    spark = staged.sparkSession
    length = len(next(iter(targets.values())))
    table = literal_table(spark, [(r, st, p) for (r, st), p in targets.items()],
                          "_rep int, _stratum int, _prefix string")
    # One row per (repeat, stratum): a broadcast of proven small size.
    joined = staged.join(F.broadcast(table), ["_rep", "_stratum"])
    if length == 0:
        return joined.drop("_prefix")
    return joined.where(F.substring("_h", 1, length) == F.col("_prefix")).drop("_prefix")


def _kth_smallest(staged: DataFrame, wanted: dict[tuple[int, int], int], key: str):
    """For each (rep, stratum) g, the (hash, key) of its wanted[g]-th smallest row (1-based).

    ``staged`` has columns _rep, _stratum, _h (32 hex digits) and ``key``.
    """
    spark = staged.sparkSession
    result: dict[tuple[int, int], tuple[str, int]] = {}
    state = {g: ("", k) for g, k in wanted.items() if k > 0}
    depth = 0
    while state:
        part = _with_prefix(staged, {g: prefix for g, (prefix, _) in state.items()})
        chunk = F.substring("_h", depth + 1, PREFIX_DIGITS)
        counts = part.groupBy("_rep", "_stratum", chunk.alias("_chunk")).agg(F.count("*").alias("_n"))
        # Only the chunk holding the k-th row of each group, one row per group, reaches the driver.
        want = literal_table(spark, [(r, st, k) for (r, st), (_, k) in state.items()],
                             "_rep int, _stratum int, _k bigint")
        order = Window.partitionBy("_rep", "_stratum").orderBy("_chunk")  # at most 4,096 chunks
        located = (counts.join(F.broadcast(want), ["_rep", "_stratum"])
                   .withColumn("_cum", F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                   .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
                   .collect())
        direct: dict[tuple[int, int], tuple[str, int]] = {}
        new_state = {}
        for row in located:
            g = (int(row["_rep"]), int(row["_stratum"]))
            prefix, k = state[g]
            full = prefix + row["_chunk"]
            remaining = k - (int(row["_cum"]) - int(row["_n"]))
            if int(row["_n"]) <= LAST_ROWS or len(full) >= 32:
                direct[g] = (full, remaining)
            else:
                new_state[g] = (full, remaining)
        if direct:
            found: dict[tuple[int, int], list[tuple[str, int]]] = {}
            rows = _with_prefix(staged, {g: full for g, (full, _) in direct.items()}) \
                .select("_rep", "_stratum", "_h", key).collect()
            for row in rows:
                found.setdefault((int(row["_rep"]), int(row["_stratum"])), []).append((row["_h"], int(row[key])))
            for g, (full, remaining) in direct.items():
                result[g] = sorted(found[g])[remaining - 1]
        state = new_state
        depth += PREFIX_DIGITS
    return result


MARGINS = [8.0, 1000.0, math.inf]  # standard deviations above the expected hash; later ones if the first is too low


def _limits(sizes: dict[int, int], p: float, margin: float) -> Column:
    """For each stratum, a hash that its ``ceil(n * p)``-th smallest one doesn't reach, or surely passes if ``margin`` is negative."""
    out = F.lit("g" if margin > 0 else "")  # above or below all hex digits
    for stratum, n in sizes.items():
        k = math.ceil(n * float(p))
        share = (k + margin * math.sqrt(k + 1)) / n
        if 0 < share < 1:
            out = F.when(F.col("_stratum") == stratum, f"{int(share * 16 ** 8):08x}").otherwise(out)
    return out


def _thresholds(drawable: DataFrame, reps: list[int], sizes: dict[int, int], p: float, key: str) -> DataFrame | None:
    """The last hash and key that each (repeat, stratum) holds out; None if ``drawable`` lacks rows that belong to it."""
    # Sizes are doubles on purpose: ceil(n * 0.1) must be taken in binary floating point.
    wanted = {(r, s): int(math.ceil(n * float(p))) for r in reps for s, n in sizes.items()}
    found = _kth_smallest(drawable.select("_rep", "_stratum", "_h", key), wanted, key)
    if len(found) < sum(k > 0 for k in wanted.values()):
        return None
    return literal_table(drawable.sparkSession, [(r, s, h, k) for (r, s), (h, k) in found.items()],
                         "_rep int, _stratum int, _th string, _tk bigint")


def _below_threshold(key: str) -> Column:
    return (F.col("_h") < F.col("_th")) | ((F.col("_h") == F.col("_th")) & (F.col(key) <= F.col("_tk")))


def holdout_flags(df: DataFrame, key: str = "row_id", value: str = "rating", p: float = 0.1, seed: int = 1, rep: int = 0,
                  breaks: list[float] | None = None, flag: str = "held_out") -> DataFrame:
    """``df`` (rows with non-null ``value``) with boolean ``flag`` marking the hold-out.

    The rows are saved with the hashes that may be drawn, so each is hashed once.
    """
    breaks = rating_breaks(df, value) if breaks is None else breaks
    sizes = stratum_sizes(df, breaks, value)
    staged = df.withColumns({"_stratum": stratum_of(value, breaks), "_rep": F.lit(int(rep))})
    for margin in MARGINS:
        low = F.filter(F.array(hold_out_hash(seed, "_rep", key)), lambda h: h < _limits(sizes, p, margin))
        hashed = saved(staged.withColumn("_h", F.get(low, F.lit(0))), "hashed-rows")
        table = _thresholds(hashed.where("_h is not null"), [int(rep)], sizes, p, key)
        if table is not None:
            break
    # One row per stratum: a broadcast of proven small size.
    joined = hashed.join(F.broadcast(table), ["_rep", "_stratum"], "left")
    return joined.withColumn(flag, F.coalesce(_below_threshold(key), F.lit(False))).select(*df.columns, flag)


def drawn_rows(df: DataFrame, reps: list[int], key: str = "row_id", value: str = "rating", p: float = 0.1, seed: int = 1) -> DataFrame:
    """The held-out rows of every draw in ``reps``, with column ``rep``; rows that no draw takes are left behind at once."""
    breaks = rating_breaks(df, value)
    sizes = stratum_sizes(df, breaks, value)
    staged = df.withColumn("_stratum", stratum_of(value, breaks))
    hashes = F.array(*[F.struct(F.lit(int(r)).alias("_rep"), hold_out_hash(seed, int(r), key).alias("_h")) for r in reps])
    for margin in MARGINS:
        drawable = saved(staged.select("*", F.inline(hashes)).where(F.col("_h") < _limits(sizes, p, margin)), "drawable-rows")
        table = _thresholds(drawable, [int(r) for r in reps], sizes, p, key)
        if table is not None:
            break
    # One row per (repeat, stratum): a broadcast of proven small size.
    joined = drawable.join(F.broadcast(table), ["_rep", "_stratum"]).where(_below_threshold(key))
    return joined.select(F.col("_rep").alias("rep"), *df.columns)


def marked_draws(df: DataFrame, draws: list[int], key: str = "row_id", value: str = "rating", p: float = 0.1, seed: int = 1,
                 breaks: list[float] | None = None) -> DataFrame:
    """``df`` with the number ``held``, whose bit i is set if draw ``draws[i]`` holds the row out; at most 31 draws.

    Nearly every hash lies clearly below or above the threshold of its draw, so only those close to it are written
    and searched. The rows themselves are written once for all draws.
    """
    breaks = rating_breaks(df, value) if breaks is None else breaks
    sizes = stratum_sizes(df, breaks, value)
    each = range(len(draws))
    wanted = {(i, s): math.ceil(n * float(p)) for i in each for s, n in sizes.items()}
    hashed = df.withColumn("_stratum", stratum_of(value, breaks)).withColumn("_hashes", F.array(*[hold_out_hash(seed, int(r), key) for r in draws]))
    hashes, near_hashes = ([F.get(name, F.lit(i)) for i in each] for name in ("_hashes", "_near"))
    for margin in MARGINS:
        limited = hashed.withColumns({"_low": _limits(sizes, p, -margin), "_high": _limits(sizes, p, margin)})
        sure = reduce(Column.__add__, [F.when(h < F.col("_low"), 1 << i).otherwise(0) for i, h in enumerate(hashes)])
        is_near = [(h >= F.col("_low")) & (h < F.col("_high")) for h in hashes]
        near = F.when(reduce(Column.__or__, is_near), F.array(*[F.when(close, h) for close, h in zip(is_near, hashes)]))
        rows = saved(limited.select(*df.columns, "_stratum", sure.alias("_sure"), near.alias("_near")), "marked-rows")
        taken = {(i, r["_stratum"]): r[f"n{i}"] for r in rows.groupBy("_stratum").agg(
            *[F.count_if(F.col("_sure").bitwiseAND(1 << i) != 0).alias(f"n{i}") for i in each]).collect() for i in each}
        left = {g: k - taken[g] for g, k in wanted.items()}
        found = {}
        if all(k > 0 for k in left.values()):
            close = rows.where("_near is not null").select("_stratum", key, F.posexplode("_near").alias("_rep", "_h")).where("_h is not null")
            found = _kth_smallest(saved(close, "near-thresholds"), left, key)
        if len(found) == len(wanted):
            break
    bits = F.lit(0)
    for (i, stratum), (last_hash, last_key) in found.items():  # the last row that each draw takes from each stratum
        h = near_hashes[i]
        taken_too = (F.col("_stratum") == stratum) & ((h < last_hash) | ((h == last_hash) & (F.col(key) <= last_key)))
        bits = bits + F.when(taken_too, 1 << i).otherwise(0)
    return rows.select(*df.columns, (F.col("_sure") + F.when(F.col("_near").isNotNull(), bits).otherwise(0)).alias("held"))


def never_kept(rows: DataFrame, column: str, least: int | None = None) -> DataFrame:
    """Values of ``column`` with ``missing``, the draws that hold out all their rows, and their number of ``rows``.

    Only those that are missing in a draw or have over ``least`` rows, if that is given, are listed, which are few.
    """
    found = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.bit_and("held").alias("missing"), F.count(F.lit(1)).alias("rows"))
    listed = F.col("missing") != 0
    return saved(found.where(listed if least is None else listed | (F.col("rows") > least)), "never-kept")


def with_seen(held: DataFrame, rows: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """``held`` with ``user_seen`` / ``item_seen``: whether user and item have a row that the draw doesn't hold out.

    They have one if ``rows``, of which ``held`` was drawn, has more rows of them than the draw. Only the few that
    have none are saved and joined, so the held-out rows seldom need a shuffle.
    """
    out = held
    for column, name in ((user, "user_seen"), (item, "item_seen")):
        drawn = held.groupBy(column).agg(F.count(F.lit(1)).alias("_held"))
        every = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_all"))
        unseen = saved(drawn.join(every, column).where("_all <= _held").select(column, F.lit(False).alias(name)), "keys-unseen")
        out = out.join(unseen, column, "left").withColumn(name, F.when(F.col(column).isNotNull(), F.coalesce(name, F.lit(True))))
    return out


def cold_start_reasons(flags: DataFrame, user: str = "user_id", item: str = "movie_id", held: str = "held_out") -> DataFrame:
    """The held-out rows of ``flags`` with ``user_seen`` and ``item_seen``, both against the original train rows."""
    return with_seen(flags.where(F.col(held)), flags, user, item)


def repair_reason(user_seen: str = "user_seen", item_seen: str = "item_seen") -> Column:
    u, i = ~F.col(user_seen), ~F.col(item_seen)
    return (F.when(u & i, F.lit("both")).when(u, F.lit("user")).when(i, F.lit("movie")))


def split_with_repair(df: DataFrame, key: str = "row_id", user: str = "user_id", item: str = "movie_id",
                      value: str = "rating", p: float = 0.1, seed: int = 1, rep: int = 0,
                      breaks: list[float] | None = None, flag: str = "is_validation") -> DataFrame:
    """Every input row with ``flag``: held out and its user and item both seen elsewhere.

    The rows are written once, by ``marked_draws``, and stay where they are: only the few users and items
    without a row outside the hold-out are joined to them.
    """
    out = marked_draws(df, [rep], key, value, p, seed, breaks)
    seen = []
    for column, name in ((user, "_user_missing"), (item, "_item_missing")):
        out = out.join(never_kept(out, column).select(column, F.col("missing").alias(name)), column, "left")
        seen.append(F.when(F.col(column).isNotNull(), F.col(name).isNull()))
    return out.select(*df.columns, F.when(F.col("held") != 0, seen[0] & seen[1]).otherwise(False).alias(flag))
