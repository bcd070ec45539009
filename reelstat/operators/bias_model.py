"""The baseline recommender ``rating ~ mu + b_i + b_u`` with shrunken biases.

* ``mu``  is the mean training rating;
* ``b_i = sum(r - mu) / (n_i + lambda)`` per item;
* ``b_u = sum(r - mu - b_i) / (n_u + lambda)`` per user, fitted once after the items.

Predictions are not clipped, and a row whose user or item has no bias predicts null so that
unscored rows stay visible in ``rmse_of``.

``sweep`` evaluates many lambda values in one plan: the item sums ``n_i`` and
``d_i = sum(r - mu)`` do not depend on lambda, so training rows meet them once and the user
aggregate carries one ``sum(b_i)`` column per lambda. No row is replicated per lambda.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import saved

# The Arrow functions are shipped by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The shrinkage grid 0, 0.25, ..., 10 (41 values).
LAMBDA_GRID = [i * 0.25 for i in range(41)]
DEFAULT_LAMBDA = 4.775


def global_mean(train: DataFrame, rating: str = "rating") -> tuple[float | None, int]:
    row = train.agg(F.avg(rating).alias("mu"), F.count(rating).alias("n")).collect()[0]
    return (None if row["mu"] is None else float(row["mu"])), int(row["n"])


def item_sums(train: DataFrame, mu: float, item: str = "movie_id", rating: str = "rating") -> DataFrame:
    return train.groupBy(item).agg(F.count("*").alias("n_i"),
                                   F.sum(F.col(rating) - F.lit(mu)).alias("d_i"))


def item_bias(train: DataFrame, mu: float, lam: float, item: str = "movie_id",
              rating: str = "rating") -> DataFrame:
    sums = item_sums(train, mu, item, rating)
    return sums.select(item, F.col("n_i").alias("n"),
                       (F.col("d_i") / (F.col("n_i") + F.lit(float(lam)))).alias("b_i"))


def user_bias(train: DataFrame, items: DataFrame, mu: float, lam: float, user: str = "user_id",
              item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """Per-user bias given item biases ``items`` (item, b_i)."""
    joined = train.select(user, item, rating).join(items.select(item, "b_i"), item, "left")
    return (joined.groupBy(user)
            .agg(F.count("*").alias("n"), F.sum(F.col(rating) - F.lit(mu) - F.col("b_i")).alias("_s"))
            .select(user, "n", (F.col("_s") / (F.col("n") + F.lit(float(lam)))).alias("b_u")))


def predict(rows: DataFrame, mu: float, items: DataFrame, users: DataFrame, user: str = "user_id",
            item: str = "movie_id", out: str = "pred") -> DataFrame:
    scored = (rows.join(items.select(item, "b_i"), item, "left")
              .join(users.select(user, "b_u"), user, "left"))
    return scored.withColumn(out, F.lit(mu) + F.col("b_i") + F.col("b_u")).drop("b_i", "b_u")


def rmse_of(scored: DataFrame, rating: str = "rating", pred: str = "pred") -> DataFrame:
    """One row: rmse over scored rows, with counts of scored and unscored rows."""
    err = F.col(rating) - F.col(pred)
    return scored.agg(
        F.sqrt(F.avg(F.when(F.col(pred).isNotNull(), err * err))).alias("rmse"),
        F.count(F.col(pred)).alias("n_scored"),
        F.count(F.when(F.col(pred).isNull(), F.lit(1))).alias("n_unscored"))


@dataclass
class BiasModel:
    """A fitted baseline model: the scalar ``mu`` and two bias tables."""
    mu: float
    lam: float
    items: DataFrame
    users: DataFrame
    user_col: str = "user_id"
    item_col: str = "movie_id"

    def transform(self, rows: DataFrame, out: str = "pred") -> DataFrame:
        return predict(rows, self.mu, self.items, self.users, self.user_col, self.item_col, out)

    def with_saved_users(self) -> "BiasModel":
        """The same model with its user biases written down, so that a join can split a hot user."""
        return replace(self, users=saved(self.users, "user-bias"))

    def save(self, path: str) -> None:
        """Write mu, item_bias and user_bias below ``path``, which must not hold them yet."""
        spark = self.items.sparkSession
        spark.createDataFrame([(self.mu, self.lam)], "mu double, lambda double") \
            .write.parquet(f"{path}/mu")
        self.items.write.parquet(f"{path}/item_bias")
        self.users.write.parquet(f"{path}/user_bias")

    @classmethod
    def load(cls, spark, path: str) -> "BiasModel":
        row = spark.read.parquet(f"{path}/mu").collect()[0]
        return cls(float(row["mu"]), float(row["lambda"]),
                   spark.read.parquet(f"{path}/item_bias"), spark.read.parquet(f"{path}/user_bias"))


@dataclass
class BiasEstimator:
    """Fits ``BiasModel`` at one shrinkage value."""
    lam: float = DEFAULT_LAMBDA
    user_col: str = "user_id"
    item_col: str = "movie_id"
    rating_col: str = "rating"

    def fit(self, train: DataFrame) -> BiasModel:
        train = train.where(F.col(self.rating_col).isNotNull())
        mu, _ = global_mean(train, self.rating_col)
        items = saved(item_bias(train, mu, self.lam, self.item_col, self.rating_col), "item-bias")
        users = user_bias(train, items, mu, self.lam, self.user_col, self.item_col, self.rating_col)
        return BiasModel(mu, self.lam, items, users, self.user_col, self.item_col)


def sweep(train: DataFrame, test: DataFrame, lambdas: list[float] = LAMBDA_GRID, user: str = "user_id",
          item: str = "movie_id", rating: str = "rating", mu: float | None = None,
          by: list[str] | None = None) -> DataFrame:
    """Test RMSE for every lambda in one plan: rows (``by``..., lambda, rmse).

    ``by`` names draw columns (e.g. ``rep``): every draw gets its own mu and biases, and
    all draws are fitted by the same aggregates, grouped by those columns as well.
    """
    by = list(by or [])
    train = train.select(*by, user, item, rating)
    test = test.select(*by, user, item, rating)
    lams = [float(x) for x in lambdas]
    if by:
        # One mean per draw: a table with one row per draw, broadcast.
        mus = F.broadcast(train.groupBy(*by).agg(F.avg(rating).alias("_mu")))
        train, test = train.join(mus, by), test.join(mus, by)
        mu_col = F.col("_mu")
    else:
        if mu is None:
            mu, _ = global_mean(train, rating)
        mu_col = F.lit(mu)
    sums = saved(train.groupBy(*by, item).agg(F.count("*").alias("n_i"), F.sum(F.col(rating) - mu_col).alias("d_i")),
                 "item-sums")

    def b_i(j):
        return F.col("d_i") / (F.col("n_i") + F.lit(lams[j]))

    with_items = train.join(sums, by + [item], "left")
    user_aggs = [F.count("*").alias("n_u"), F.sum(F.col(rating) - mu_col).alias("r_u")]
    user_aggs += [F.sum(b_i(j)).alias(f"_bi{j}") for j in range(len(lams))]
    users = saved(with_items.groupBy(*by, user).agg(*user_aggs), "user-sums")

    scored = test.join(sums, by + [item], "left").join(users, by + [user], "left")
    errs = []
    for j, lam in enumerate(lams):
        b_u = (F.col("r_u") - F.col(f"_bi{j}")) / (F.col("n_u") + F.lit(lam))
        err = F.col(rating) - (mu_col + b_i(j) + b_u)
        errs.append(F.sqrt(F.avg(err * err)).alias(f"_rmse{j}"))
    wide = scored.groupBy(*by).agg(*errs) if by else scored.agg(*errs)
    pairs = F.array(*[F.struct(F.lit(lam).alias("lambda"), F.col(f"_rmse{j}").alias("rmse"))
                      for j, lam in enumerate(lams)])
    return wide.select(*by, F.inline(pairs))


def _user_sums(rows: pa.Table, items: pa.Table, means: np.ndarray, lams: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
    """The users whom a draw tests, and what their test errors depend on.

    These are sums, so those of parts of a user can be added: n and sum(r - mu) of the training rows, n of the test
    rows, and for each lambda sum(b_i) of the training rows, sum(e) and sum(e * e) of the test rows, e being r - mu - b_i.
    """
    table = lambda name: items.column(name).combine_chunks().flatten().to_numpy().reshape(len(items), -1)[:, draw]
    column = lambda name: rows.column(name).to_numpy()
    n = items.column("n").to_numpy() - table("test_n")
    d = items.column("s").to_numpy() - table("test_s") - means[draw] * n
    ids = items.column("id").to_numpy()
    order = np.argsort(ids)
    users, user = np.unique(column("user"), return_inverse=True)
    item, test = order[np.searchsorted(ids, column("item"), sorter=order)], (column("tested") >> draw & 1).astype(bool)
    rest = column("rating") - means[draw]
    counted = lambda at, weights=None: np.bincount(user[at], None if weights is None else weights, len(users))
    sums = np.zeros((len(users), 3 + 3 * len(lams)))
    sums[:, 0], sums[:, 1], sums[:, 2] = counted(~test), counted(~test, rest[~test]), counted(test)
    item_train, item_test = item[~test], item[test]
    for j, lam in enumerate(lams):
        b = np.where(n > 0, d / np.where(n > 0, n + lam, 1), 0)
        e = rest[test] - b[item_test]
        for k, part in enumerate((counted(~test, b[item_train]), counted(test, e), counted(test, e * e))):
            sums[:, 3 + k * len(lams) + j] = part
    return users, sums


def _squared_errors(sums: np.ndarray, lams: np.ndarray) -> np.ndarray:
    """The number of test rows and, for each lambda, their squared errors, added up over users with such ``sums``."""
    n, r, tested = (sums[:, k, None] for k in range(3))
    b, e, ee = np.split(sums[:, 3:], 3, axis=1)
    known = (tested > 0) & (n > 0)
    b_u = np.where(known, (r - b) / np.where(known, n + lams, 1), 0)
    return np.append(tested.sum(), np.where(known, ee - 2 * b_u * e + tested * b_u * b_u, 0).sum(axis=0))


SUMS_SCHEMA = "part_of long, draw int, sums array<double>"
ROWS_OF_PART = 500_000  # of a user, which a task takes at once; rows of larger users are dealt to several
ROWS_OF_GROUP = 1_000_000


def _sums_table(found: list[tuple]) -> pa.Table:
    part_of, draw, sums = zip(*found) if found else ([], [], [])
    return pa.table({"part_of": pa.array(part_of, pa.int64()), "draw": pa.array(draw, pa.int32()), "sums": pa.array(list(sums), pa.list_(pa.float64()))})


def holdout_sweep(rows: DataFrame, draws: list[int], lambdas: list[float] = LAMBDA_GRID) -> DataFrame:
    """RMSE curves (rep, lambda, rmse) of several hold-outs, one for each of ``draws``.

    ``rows`` has row_id, user_id, movie_id, rating, ``tested``, whose bit i is set if the row is a test row of
    ``draws[i]``, and user_rows, the user's number of rows if it is above ``ROWS_OF_PART``. A draw trains on all rows
    but its test rows.

    The rows are grouped by user, and each group gets the sums of its movies once. So neither rows nor biases are
    repeated for every draw and lambda, and only sums of errors leave a group.
    """
    spark = rows.sparkSession
    lams, n_draws = np.array(lambdas, float), len(draws)
    bits = [F.col("tested").bitwiseAND(1 << i) != 0 for i in range(n_draws)]
    items = saved(rows.groupBy(F.col("movie_id").alias("item")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.array(*[F.count_if(b) for b in bits]).alias("test_n"),
        F.array(*[F.sum(F.when(b, F.col("rating")).otherwise(0.0)) for b in bits]).alias("test_s")), "item-sums")
    total = items.agg(F.sum("n").alias("n"), F.sum("s").alias("s"), *[F.sum(F.get(c, F.lit(i))).alias(f"{c}{i}") for i in range(n_draws)
                                                                   for c in ("test_n", "test_s")]).first()
    if not total["n"]:
        return spark.createDataFrame([], "rep int, lambda double, rmse double")
    means = np.array([(total["s"] - total[f"test_s{i}"]) / max(total["n"] - total[f"test_n{i}"], 1) for i in range(n_draws)])

    groups = max(2 * spark.sparkContext.defaultParallelism, -(-total["n"] // ROWS_OF_GROUP))
    large = F.col("user_rows") > ROWS_OF_PART
    part = F.when(large, F.pmod(F.xxhash64("row_id"), F.ceil(F.col("user_rows") / ROWS_OF_PART))).otherwise(0)
    placed = rows.where("user_id is not null and movie_id is not null").select(
        F.pmod(F.xxhash64("user_id", part), F.lit(groups)).cast("int").alias("group"), F.col("user_id").alias("user"),
        F.col("movie_id").alias("item"), F.col("rating").cast("double").alias("rating"), "tested", F.coalesce(large, F.lit(False)).alias("large"))
    of_group = placed.select(F.col("group").alias("to_group"), F.col("item").alias("id")).distinct().join(items.withColumnRenamed("item", "id"), "id")

    def errors(ratings: pa.Table, sums: pa.Table) -> pa.Table:
        found = []
        shared = np.unique(ratings.column("user").to_numpy()[ratings.column("large").to_numpy()])
        for draw in range(n_draws):
            users, of_user = _user_sums(ratings, sums, means, lams, draw)
            apart = np.isin(users, shared)
            found += [(None, draw, _squared_errors(of_user[~apart], lams)), *((u, draw, x) for u, x in zip(users[apart], of_user[apart]))]
        return _sums_table(found)

    def joined(parts: pa.Table) -> pa.Table:
        added = np.sum(parts.column("sums").to_pylist(), axis=0)
        return _sums_table([(None, parts.column("draw")[0].as_py(), _squared_errors(added[None], lams))])

    found = saved(placed.groupBy("group").cogroup(of_group.groupBy("to_group")).applyInArrow(errors, SUMS_SCHEMA), "squared-errors")
    of_large = found.where("part_of is not null").groupBy("part_of", "draw").applyInArrow(joined, SUMS_SCHEMA)
    every = found.where("part_of is null").unionByName(of_large).groupBy("draw").agg(
        *[F.sum(F.get("sums", F.lit(j))).alias(f"s{j}") for j in range(len(lams) + 1)]).where("s0 > 0")
    return every.select(F.get(F.array(*[F.lit(int(r)) for r in draws]), F.col("draw")).alias("rep"), F.inline(F.array(*[
        F.struct(F.lit(float(lam)).alias("lambda"), F.sqrt(F.col(f"s{j}") / F.col("s0")).alias("rmse")) for j, lam in enumerate(lams, 1)])))


def argmin_lambda(curve: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Lowest rmse per group, the smallest lambda on ties: best_lambda, rmse."""
    best = F.min_by(F.col("lambda"), F.struct("rmse", "lambda"))
    aggs = [best.alias("best_lambda"), F.min("rmse").alias("rmse")]
    return curve.groupBy(*by).agg(*aggs) if by else curve.agg(*aggs)
