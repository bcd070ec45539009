"""The whole model job against the same steps in pandas, its restart, and its refusal of another seed."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from reelstat.operators import bias_model as bm
from reelstat.operators import split
from reelstat.plans.model import RepeatedHoldouts, fit_and_evaluate
from reelstat.plans.model_sql import TRAIN
from reelstat.session import finished, saved, scratch_dir
from tests.compare import data_dir, duck


def error(train, test, lam):
    """Test error of the bias model, fitted in pandas."""
    mu = train["rating"].mean()
    rest = train["rating"] - mu
    by_movie = rest.groupby(train["movie_id"])
    items = by_movie.sum() / (by_movie.size() + lam)
    by_user = (rest - train["movie_id"].map(items)).groupby(train["user_id"])
    users = by_user.sum() / (by_user.size() + lam)
    wrong = test["rating"] - mu - test["movie_id"].map(items) - test["user_id"].map(users)
    return math.sqrt((wrong ** 2).mean())


def draw(rows, rep):
    """Train and test rows of one repeated hold-out with seed 1."""
    breaks = np.unique(np.quantile(rows["rating"], [0, 0.25, 0.5, 0.75, 1]))
    order = [hashlib.md5(f"1:{rep}:{key}".encode()).hexdigest() for key in rows["row_id"]]
    rows = rows.assign(stratum=np.searchsorted(breaks[1:-1], rows["rating"]), order=order).sort_values("order")
    size = rows.groupby("stratum")["row_id"].transform("size")
    held = rows.groupby("stratum").cumcount() < np.ceil(size * 0.1)
    seen = rows[~held]
    test = held & rows["user_id"].isin(seen["user_id"]) & rows["movie_id"].isin(seen["movie_id"])
    return rows[~test], rows[test]


def test_model_job_equals_pandas_and_restarts(spark):
    data, out = data_dir("sf0.001"), scratch_dir(spark, "model-job-test")
    result = fit_and_evaluate(spark, data, out).first()
    tuned = {r["rep"]: r for r in finished(spark, os.path.join(out, "tuned")).collect()}
    rows = duck(data).execute(TRAIN).df()
    for rep in range(1, 11):
        train, test = draw(rows, rep)
        curve = {i / 4: error(train, test, i / 4) for i in range(41)}
        assert tuned[rep]["best_lambda"] == min(curve, key=curve.get)
        assert tuned[rep]["rmse"] == pytest.approx(min(curve.values()), abs=1e-9)
    assert result["lambda"] == pytest.approx(np.mean([r["best_lambda"] for r in tuned.values()]))
    assert not os.path.exists(os.path.join(out, "split"))  # no third copy of the rows beside train and validation
    assert fit_and_evaluate(spark, data, out).first() == result
    with pytest.raises(ValueError):
        fit_and_evaluate(spark, data, out, seed=2)


def test_curves_of_repeated_draws_equal_single_fits(spark, monkeypatch):
    monkeypatch.setattr(bm, "ROWS_OF_PART", 60)  # so the largest users are dealt to several tasks
    r = np.random.default_rng(5)
    rows = pd.DataFrame({"row_id": np.arange(3000), "user_id": np.minimum(r.integers(0, 60, 3000), 40), "movie_id": r.zipf(1.5, 3000) % 90,
                         "rating": r.integers(1, 11, 3000) / 2, "ts": 0})
    draws = RepeatedHoldouts(spark.createDataFrame(rows), [3, 5])
    assert draws.rows.count() == len(rows)  # rows are not repeated for a draw
    held, curves = draws.held().toPandas(), draws.curves().toPandas()
    for rep in (3, 5):
        train, test = draw(rows, rep)
        mine = held[held["rep"] == rep]
        assert set(mine["row_id"][mine["in_test"]]) == set(test["row_id"])
        assert len(mine) == sum(math.ceil(n * 0.1) for n in rows.groupby(np.searchsorted(
            np.unique(np.quantile(rows["rating"], [0, 0.25, 0.5, 0.75, 1]))[1:-1], rows["rating"])).size())
        curve = curves[curves["rep"] == rep].set_index("lambda")["rmse"]
        assert [curve[x] for x in (0.25, 4.0, 10.0)] == pytest.approx([error(train, test, x) for x in (0.25, 4.0, 10.0)], abs=1e-9)


def test_held_rows_are_listed_without_a_function_call_for_every_draw(spark):
    train = spark.createDataFrame([(i, i % 7, i % 5, float(i % 4), i) for i in range(200)],
                                  "row_id long, user_id long, movie_id long, rating double, ts long")
    draws = RepeatedHoldouts(train)
    assert "ts" not in draws.rows.columns  # times are not written for the draws
    held = draws.held()
    assert "lambda" not in held._jdf.queryExecution().optimizedPlan().toString()
    assert {r["rep"]: r["count"] for r in held.groupBy("rep").count().collect()}.keys() == set(range(1, 11))


def test_split_writes_no_hashes_of_rows_that_are_clearly_in_or_out(spark, monkeypatch):
    written = {}

    def noted(df, name):
        written[name] = saved(df, name)
        return written[name]

    monkeypatch.setattr(split, "saved", noted)
    rows = spark.createDataFrame([(i, i % 50, i % 20, 3.0) for i in range(20000)], "row_id long, user_id long, movie_id long, rating double")
    assert split.split_with_repair(rows).where("is_validation").count() == 2000
    assert "hashed-rows" not in written and written["marked-rows"].where("_near is not null").count() < 5000
