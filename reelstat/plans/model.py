"""The model jobs: train/validation split, bias model, lambda sweep, tuning and scoring.

The split is saved once per job (Parquet in the shared folder), so the many aggregates of a fit or a sweep reread it instead of recomputing hashes and quantiles.
Only scalars (mu, quantile break points, hash thresholds) and RMSE curves reach the driver.
"""

from __future__ import annotations

import os
import uuid
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import genre_tokens, literal_table, utc_year
from reelstat.operators import bias_model as bm
from reelstat.operators.split import (cold_start_reasons, drawn_rows, holdout_flags, marked_draws, never_kept, repair_reason,
                                      split_with_repair, with_seen)
from reelstat.plans.common import load, publish, rated
from reelstat.session import finished, saved, scratch_dir, written_once

SEED = 1
HOLDOUT_P = 0.1
REPEATS = 10
MODEL_COLUMNS = ["row_id", "user_id", "movie_id", "rating", "ts"]
TUNING_COLUMNS = MODEL_COLUMNS[:-1]  # times take a third of the space of the log and play no part in tuning


# -- split ------------------------------------------------------------------------------------

def holdout(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    return holdout_flags(rated(ratings).select(*MODEL_COLUMNS), p=HOLDOUT_P, seed=seed, rep=0)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 10% hold-out of rated rows with exact per-stratum counts: row_id, held_out."""
    ratings, _ = load(spark, data_dir)
    return holdout(ratings).select("row_id", "held_out")


def cold_start_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows that must return to train, with reason user / movie / both."""
    ratings, _ = load(spark, data_dir)
    checked = cold_start_reasons(holdout(ratings))
    return (checked.where(~(F.col("user_seen") & F.col("item_seen")))
            .select("row_id", "user_id", "movie_id", repair_reason().alias("reason")))


def split_rows(ratings: DataFrame, seed: int = SEED, columns: list[str] = MODEL_COLUMNS) -> DataFrame:
    """Rated rows with ``is_validation`` after the hold-out and the cold-start repair."""
    return split_with_repair(rated(ratings).select(*columns), p=HOLDOUT_P, seed=seed, rep=0)


def check_all_seen(train: DataFrame, valid: DataFrame) -> None:
    """Fail if the validation rows hold a user or movie that the training rows lack."""
    for key in ("user_id", "movie_id"):
        if not valid.select(key).distinct().join(train.select(key).distinct(), key, "left_anti").isEmpty():
            raise AssertionError(f"validation holds a {key} that train lacks")


def split_train_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rated row with title, genres and is_validation.

    Writes the tables ``train`` and ``validation`` below ``out_dir`` and checks that every user and
    movie of the second is in the first.
    """
    ratings, movies = load(spark, data_dir)
    split = saved(split_rows(ratings).join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
                  .select(*MODEL_COLUMNS, "title", "genres", "is_validation"), "split")
    out_dir = out_dir or scratch_dir(spark, "train-validation")
    train = publish(_train(split).drop("is_validation"), "train", os.path.join(out_dir, "train"))
    valid = publish(_validation(split).drop("is_validation"), "validation", os.path.join(out_dir, "validation"))
    check_all_seen(train, valid)
    return train.withColumn("is_validation", F.lit(False)).unionByName(valid.withColumn("is_validation", F.lit(True)))


def model_split(spark: SparkSession, data_dir: str, seed: int = SEED, columns: list[str] = MODEL_COLUMNS) -> DataFrame:
    ratings, _ = load(spark, data_dir)
    return saved(split_rows(ratings, seed, columns), "split")


def _train(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_validation"))


def _validation(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_validation"))


# -- the model at lambda 4.775 -------------------------------------------------------------------

def _mean_and_validation(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The mean training rating in one row (mu, n_train), and the validation rows.

    What is left of the log's sum and count without the validation rows belongs to the training rows, so
    only the held-out tenth is written.
    """
    rows = rated(load(spark, data_dir)[0]).select(*MODEL_COLUMNS)
    held = with_seen(drawn_rows(rows, [0], p=HOLDOUT_P, seed=SEED), rows)
    valid = saved(held.where("user_seen and item_seen"), "validation")
    sums = [t.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("s")).first() for t in (rows, valid)]
    n = sums[0]["n"] - sums[1]["n"]
    return literal_table(spark, [((sums[0]["s"] - sums[1]["s"]) / n if n else None, n)], "mu double, n_train bigint"), valid


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating (mu) and the number of training rows."""
    return _mean_and_validation(spark, data_dir)[0]


def _fit(train: DataFrame, lam: float = bm.DEFAULT_LAMBDA) -> bm.BiasModel:
    return bm.BiasEstimator(lam).fit(train)


def item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken per-movie bias at lambda 4.775."""
    return _fit(_train(model_split(spark, data_dir))).items


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken per-user bias at lambda 4.775, fitted once after the movie biases."""
    return _fit(_train(model_split(spark, data_dir))).users


def _predicted_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    split = model_split(spark, data_dir)
    model = _fit(_train(split)).with_saved_users()
    return model.transform(_validation(split))


def predict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation rating with its unclipped prediction mu + b_i + b_u."""
    return _predicted_validation(spark, data_dir).select("row_id", "user_id", "movie_id", "rating", "pred")


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE at lambda 4.775 with scored and unscored counts."""
    return bm.rmse_of(_predicted_validation(spark, data_dir))


def naive_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of always predicting the training mean."""
    mean, valid = _mean_and_validation(spark, data_dir)
    mu = F.lit(mean.first()["mu"])
    err = F.col("rating") - mu
    return valid.agg(mu.alias("mu"), F.sqrt(F.avg(err * err)).alias("rmse"))


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE at each of the 41 lambda values 0, 0.25, ..., 10 (diagnostic only)."""
    split = model_split(spark, data_dir)
    return bm.sweep(_train(split), _validation(split))


def residual_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation residual per genre label (each label of a movie counted once)."""
    _, movies = load(spark, data_dir)
    scored = _predicted_validation(spark, data_dir)
    per_movie = scored.groupBy("movie_id").agg(F.count("*").alias("n"),
                                               F.sum(F.col("rating") - F.col("pred")).alias("s"))
    labels = movies.where(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))
    return per_movie.join(labels, "movie_id").groupBy("genre").agg(
        F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("mean_residual"))


def residual_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation residual per UTC rating year."""
    scored = _predicted_validation(spark, data_dir).where(F.col("ts").isNotNull())
    return scored.groupBy(utc_year("ts").alias("rate_year")).agg(
        F.count("*").alias("n"), F.avg(F.col("rating") - F.col("pred")).alias("mean_residual"))


# -- repeated hold-outs and tuning ------------------------------------------------------------

class RepeatedHoldouts:
    """Ten stratified 10% draws inside the training rows, each repaired for cold starts.

    All draws run in one plan: the training rows are scanned and hashed once, and each row has one bit for every
    draw that holds it out, so no row is repeated for a draw.
    """

    def __init__(self, train: DataFrame, reps: list[int] | None = None, seed: int = SEED, p: float = HOLDOUT_P):
        self.reps = list(reps or range(1, REPEATS + 1))
        marked = marked_draws(train.select(*TUNING_COLUMNS), self.reps, p=p, seed=seed)
        self.rows = marked
        for key, name in (("user_id", "user"), ("movie_id", "item")):
            few = never_kept(marked, key, bm.ROWS_OF_PART).toDF(key, f"{name}_missing", f"{name}_rows")
            self.rows = self.rows.join(few, key, "left")

    def held(self) -> DataFrame:
        """The held-out rows of every draw: rep, row_id and in_test, false for rows that return to train."""
        def bit(name: str):
            return F.call_function("shiftright", F.coalesce(name, F.lit(0)), F.col("draw")).bitwiseAND(1)

        def seen(key: str, missing: str):
            return F.when(F.col(key).isNotNull(), bit(missing) == 0)

        draws = F.explode(F.array(*[F.lit(i) for i in range(len(self.reps))])).alias("draw")
        return (self.rows.where("held != 0").select("row_id", "user_id", "movie_id", "held", "user_missing", "item_missing", draws)
                .where(bit("held") == 1)
                .select(F.get(F.array(*[F.lit(r) for r in self.reps]), F.col("draw")).alias("rep"), "row_id",
                        (seen("user_id", "user_missing") & seen("movie_id", "item_missing")).alias("in_test")))

    def curves(self) -> DataFrame:
        missing = F.coalesce("user_missing", F.lit(0)).bitwiseOR(F.coalesce("item_missing", F.lit(0)))
        tested = F.when(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull(), F.col("held").bitwiseAND(F.bitwise_not(missing)))
        rows = self.rows.select("row_id", "user_id", "movie_id", "rating", "user_rows", F.coalesce(tested, F.lit(0)).alias("tested"))
        return bm.holdout_sweep(rows, self.reps)


def repeated_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rep, row_id, in_test) for the held-out rows of ten draws inside train."""
    return RepeatedHoldouts(_train(model_split(spark, data_dir, columns=TUNING_COLUMNS))).held()


def rep_curves(train: DataFrame, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """41-point curves of the ten repeats. With ``out_dir`` the curves are written per
    repeat (below ``out_dir/repeat-<r>``) and a restart computes only the repeats still missing."""
    spark = train.sparkSession
    reps = list(range(1, REPEATS + 1))
    if out_dir is None:
        return RepeatedHoldouts(train, reps, seed).curves()
    folders = {r: os.path.join(out_dir, f"repeat-{r}") for r in reps}
    missing = [r for r in reps if finished(spark, folders[r]) is None]
    if missing:
        curves = saved(RepeatedHoldouts(train, missing, seed).curves(), "curves")
        for r in missing:
            written_once(spark, folders[r], lambda: curves.where(F.col("rep") == r))
    return reduce(DataFrame.unionByName, [finished(spark, folders[r]) for r in reps])


def tune_frame(train: DataFrame, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    curves = rep_curves(train, out_dir, seed)
    return bm.argmin_lambda(curves, ["rep"]).select("rep", "best_lambda", "rmse")


def tune_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best lambda and its hold-out RMSE for each of the ten repeats inside train."""
    return tune_frame(_train(model_split(spark, data_dir, columns=TUNING_COLUMNS)))


def summarise_tuning(tuned: DataFrame) -> DataFrame:
    return tuned.agg(F.avg("best_lambda").alias("lambda"), F.avg("rmse").alias("tuning_rmse"))


def tuning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the ten tuned lambdas and of their hold-out minima."""
    return summarise_tuning(tune_lambda(spark, data_dir))


def fit_and_evaluate_job(spark: SparkSession, ratings: DataFrame, out_dir: str, seed: int = SEED) -> DataFrame:
    """Split, tune inside train, refit on all train, score validation once.

    Writes ``train``, ``validation``, ``tuning/repeat-<r>`` (41-point curves), ``tuned``,
    ``model/run-<id>/{mu,item_bias,user_bias}`` and ``evaluation`` under ``out_dir``. Finished steps
    are reused on restart, so a folder belongs to one state of the ratings; one that was made with
    another seed is refused.
    """
    def step(name: str, build) -> DataFrame:
        return written_once(spark, os.path.join(out_dir, name), build)

    made_with = step("settings", lambda: literal_table(spark, [(seed,)], "seed bigint")).first()["seed"]
    if made_with != seed:
        raise ValueError(f"{out_dir} was made with seed {made_with}, not {seed}")
    split = cache(lambda: split_rows(ratings, seed))  # both tables come from the rows that it marked, without a third copy
    train = step("train", lambda: _train(split()).drop("is_validation"))
    valid = step("validation", lambda: _validation(split()).drop("is_validation"))
    check_all_seen(train, valid)
    tuned = step("tuned", lambda: tune_frame(train, os.path.join(out_dir, "tuning"), seed))

    def evaluate() -> DataFrame:
        summary = summarise_tuning(tuned).first()
        model_dir = os.path.join(out_dir, "model", f"run-{uuid.uuid4().hex}")
        _fit(train, float(summary["lambda"])).save(model_dir)
        model = bm.BiasModel.load(spark, model_dir)
        err = F.col("rating") - F.lit(model.mu)
        naive = valid.agg(F.sqrt(F.avg(err * err))).first()[0]
        return literal_table(
            spark, [(summary["lambda"], summary["tuning_rmse"], bm.rmse_of(model.transform(valid)).first()["rmse"], naive,
                     train.count(), valid.count())],
            "lambda double, tuning_rmse double, validation_rmse double, naive_rmse double, n_train bigint, n_validation bigint")

    return step("evaluation", evaluate)


def fit_and_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """End-to-end model job; one result row (lambda, errors, split sizes)."""
    ratings, _ = load(spark, data_dir)
    return fit_and_evaluate_job(spark, ratings, out_dir or scratch_dir(spark, "fit-and-evaluate"), seed)


# -- scoring new drops ----------------------------------------------------------------------------

def full_log_model(ratings: DataFrame, lam: float = bm.DEFAULT_LAMBDA) -> bm.BiasModel:
    """The model fitted on every rated row of the log (no split)."""
    return _fit(rated(ratings).select(*TUNING_COLUMNS), lam)


def score_rows(model: bm.BiasModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("file", "line_no", "user_id", "movie_id", "rating", "pred",
                         (F.col("rating") - F.col("pred")).alias("error"))


def score_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid drop lines scored by the model fitted on the whole rating log."""
    from reelstat.plans.ingest import ingest_rating_lines
    ratings, _ = load(spark, data_dir)
    return score_rows(full_log_model(ratings).with_saved_users(), ingest_rating_lines(spark, data_dir))
