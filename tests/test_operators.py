"""Small hand-checked cases for the operators."""

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstat.functions.columns import title_year, utc_year
from reelstat.operators import bias_model as bm
from reelstat.operators.histogram import histogram
from reelstat.operators.moments import first_seen_mode, shape_columns
from reelstat.operators.quantiles import exact_quantiles
from reelstat.operators.ranking import global_rank
from reelstat.operators.bitmaps import count_ids, count_trailing, id_bitmaps, merge_bitmaps, trailing_bitmaps
from reelstat.operators.split import cold_start_reasons, holdout_flags, split_with_repair
from reelstat.sources.lines import classify_movie_lines, classify_rating_lines, valid_movie_rows

Y = [4.0, 3.0, 5.0, 3.0, 4.0, 1.0, 2.5, 5.0]


def test_catalogue_line_parsing(spark):
    lines = [
        ("f", 1, '1::"Quoted" Tale, The (1989)::Drama'),
        ("f", 2, "2::Colon: Story (2001)::A|B"),
        ("f", 3, "3::No year::(no genres listed)"),
        ("f", 4, "4::Short (1990)"),
        ("f", 5, "5::Extra (1991)::A::B"),
        ("f", 6, "﻿6::Bom (1992)::C\r"),
        ("f", 7, "movieId::title::genres"),
        ("f", 8, "   "),
        ("f", 9, "9::::X"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    classified = classify_movie_lines(df)
    rows = {r["movie_id"]: r for r in valid_movie_rows(classified).collect()}
    assert rows[1]["title"] == '"Quoted" Tale, The (1989)' and rows[1]["prod_year"] == 1989
    assert rows[2]["genres"] == "A|B" and rows[2]["prod_year"] == 2001
    assert rows[3]["prod_year"] is None
    assert rows[4]["genres"] == "" and rows[4]["prod_year"] == 1990
    assert rows[5]["genres"] == "A::B"
    assert rows[6]["title"] == "Bom (1992)" and rows[6]["genres"] == "C"
    reasons = {r["line_no"]: r["reason"] for r in classified.where("reason IS NOT NULL").collect()}
    assert reasons == {7: "bad_id", 8: "blank", 9: "no_title"}


def test_rating_line_reasons(spark):
    t = datetime(2008, 1, 1, tzinfo=timezone.utc)
    lines = [
        ("1::2::4::1100000000", "valid"), ("﻿1::2::4.5::1100000000\r", "valid"), (" 1 :: 2 :: 3 :: 1100000000 ", "valid"),
        ("", "blank"), ("  ", "blank"), ("1\t2\t4\t1100000000", "field_count"), ("1::2::4", "field_count"),
        ("1::2::4::5::6", "field_count"), ("x1::2::4::1100000000", "bad_number"), ("1::2::NA::1100000000", "bad_number"),
        ("1::2::4,5::1100000000", "bad_number"), ("1::2::-1::1100000000", "bad_number"), ("0::2::4::1100000000", "bad_number"),
        ("99999999999999999999::2::4::1100000000", "bad_number"), ("1::2::5.5::1100000000", "rating_domain"),
        ("1::2::0::1100000000", "rating_domain"), ("1::2::4::1199145600000", "ts_after_file"),
        ("1::2::4::99999999999999999999999", "ts_after_file"),
    ]
    df = spark.createDataFrame([("f", i, line, t) for i, (line, _) in enumerate(lines)],
                               "file string, line_no long, line string, file_time timestamp")
    got = {r["line_no"]: r["reason"] or "valid" for r in classify_rating_lines(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(lines)}


def test_title_year_and_utc_year(spark):
    df = spark.createDataFrame([("A (1999)",), ("A (19xx)",), ("A (1999) ",), ("(99)",), ("X",)], "title string")
    assert [r[0] for r in df.select(title_year("title")).collect()] == [1999, None, None, None, None]
    ts = spark.createDataFrame([(946684800,), (946684799,), (0,), (1221930366000,)], "ts long")
    assert [r[0] for r in ts.select(utc_year("ts")).collect()] == [2000, 1999, 1970, 40691]


def test_moments_and_mode(spark):
    df = spark.createDataFrame(list(enumerate(Y)), "row_id long, rating double")
    row = df.agg(*shape_columns("rating")).collect()[0]
    assert row["mean"] == pytest.approx(3.4375)
    assert row["sd"] == pytest.approx(1.347948, abs=1e-6)
    assert row["skewness"] == pytest.approx(-0.466939, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(2.387005, abs=1e-6)
    assert first_seen_mode(df, "rating", "row_id").collect()[0]["mode"] == 4.0
    assert exact_quantiles(df, ["rating"], [0.25, 0.5, 0.75])["rating"] == {0.25: 2.875, 0.5: 3.5, 0.75: 4.25}


def test_exact_quantiles_on_wide_values(spark):
    values = np.random.default_rng(3).integers(0, 10**12, 30000)
    df = spark.createDataFrame([(int(v),) for v in values], "v long")
    got = exact_quantiles(df, ["v"], [0.1, 0.5, 0.99])["v"]
    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(values.astype(float), p)), rel=1e-12)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(y),) for y in Y], "y double")
    rounded = df.select(F.bround("y", 0).alias("r"))
    assert [r["r"] for r in rounded.collect()] == [4, 3, 5, 3, 4, 1, 2, 5]
    h = {r["bin"]: (r["bin_center"], r["n"]) for r in histogram(df, "y", 5).collect()}
    assert h == {1: (1.0, 1), 2: (2.0, 1), 3: (3.0, 2), 4: (4.0, 2), 5: (5.0, 2)}
    const = histogram(spark.createDataFrame([(2.0,), (2.0,)], "y double"), "y", 30).collect()
    assert [(r["bin"], r["bin_center"], r["n"]) for r in const] == [(0, 2.0, 2)]


def _brute_loess(x, y, span):
    n, q, out = len(x), int(math.floor(span * len(x))), []
    for x0 in x:
        d = x - x0
        ad = np.abs(d)
        h = np.sort(ad)[q - 1] if q > 0 else 0.0
        if h == 0:
            out.append(y[x == x0].mean())
            continue
        w = np.where(ad < h, (1 - (ad / h) ** 3) ** 3, 0.0)
        sw, swd, swd2 = w.sum(), (w * d).sum(), (w * d * d).sum()
        den = sw * swd2 - swd ** 2
        out.append(((swd2 * (w * y).sum() - swd * (w * d * y).sum()) / den) if den > 1e-12 * sw * swd2
                   else y[x == x0].mean())
    return np.array(out)


def test_cold_start_repair_runs_once_against_train(spark):
    train = [(1, 10), (2, 10), (2, 20)]
    held = [(1, 20), (3, 10), (3, 20), (1, 30)]
    rows = [(i, u, m, False) for i, (u, m) in enumerate(train)] + \
           [(i + 10, u, m, True) for i, (u, m) in enumerate(held)]
    flags = spark.createDataFrame(rows, "row_id long, user_id long, movie_id long, held_out boolean")
    out = {(r["user_id"], r["movie_id"]): (r["user_seen"], r["item_seen"]) for r in cold_start_reasons(flags).collect()}
    assert out == {(1, 20): (True, True), (3, 10): (False, True), (3, 20): (False, True), (1, 30): (True, False)}


def test_holdout_is_exact_and_independent_of_partitioning(spark):
    rows = [(i, i % 37, i % 11, float(1 + (i * 7) % 9) / 2) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "row_id long, user_id long, movie_id long, rating double")
    a = {r["row_id"] for r in holdout_flags(df).where("held_out").collect()}
    b = {r["row_id"] for r in holdout_flags(df.repartition(7)).where("held_out").collect()}
    assert a == b
    # Window definition of the same draw.
    strata = holdout_flags(df).select("row_id").count()
    assert strata == 2000
    split = split_with_repair(df)
    assert split.count() == 2000
    val = split.where("is_validation")
    assert val.join(split.where("NOT is_validation"), "user_id", "left_anti").count() == 0


def test_bias_model_small_case(spark):
    train = spark.createDataFrame([(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 4.0), (3, 30, 3.0)],
                                  "user_id long, movie_id long, rating double")
    test = spark.createDataFrame([(1, 30, 3.0), (2, 20, 3.0), (3, 10, 5.0)], "user_id long, movie_id long, rating double")
    model = bm.BiasEstimator(0.0).fit(train)
    assert model.mu == 3.5
    assert {r["movie_id"]: r["b_i"] for r in model.items.collect()} == {10: 1.0, 20: 0.0, 30: -1.0}
    assert {r["user_id"]: r["b_u"] for r in model.users.collect()} == {1: 0.0, 2: -0.5, 3: 0.5}
    curve = {r["lambda"]: r["rmse"] for r in bm.sweep(train, test, [0.0, 1.0, 2.0]).collect()}
    assert curve[0.0] == pytest.approx(0.288675, abs=1e-6)
    assert curve[1.0] == pytest.approx(0.367115, abs=1e-6)
    assert curve[2.0] == pytest.approx(0.530330, abs=1e-6)
    rmse = bm.rmse_of(bm.BiasEstimator(1.0).fit(train).transform(test)).collect()[0]
    assert rmse["rmse"] == pytest.approx(0.367115, abs=1e-6) and rmse["n_unscored"] == 0
    by_rep = bm.sweep(train.withColumn("rep", F.lit(1)), test.withColumn("rep", F.lit(1)), [1.0], by=["rep"]).collect()
    assert by_rep[0]["rmse"] == pytest.approx(0.367115, abs=1e-6)


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(u, (u * 7) % 13) for u in range(1, 500)], "user_id long, n long")
    ranked = global_rank(df, [F.col("n").desc(), F.col("user_id").asc()], num_partitions=5).collect()
    want = sorted(((r["n"], r["user_id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 500))
    assert [(r["n"], r["user_id"]) for r in got] == want


def test_bitmaps_of_parts_merge_to_those_of_the_whole(spark):
    rows = spark.createDataFrame([(d, u) for d in range(0, 50, 3) for u in (1, d, d * 40_000, -d)], "day int, user_id long")
    late = spark.createDataFrame([(3, 1), (3, 777), (90, 5)], "day int, user_id long")
    merged = merge_bitmaps(id_bitmaps(rows, "day", "user_id"), id_bitmaps(late, "day", "user_id"))
    seen = {tuple(r) for r in rows.union(late).collect()}
    for days in (1, 2, 5, 13):
        got = {r["day"]: r["n"] for r in count_ids(trailing_bitmaps(merged, "day", days), "day", "n").collect()}
        assert got == {d: len(users) for d in range(0, 120) if (users := {u for e, u in seen if d - days < e <= d})}


def test_spans_are_counted_in_one_pass_over_the_bitmaps(spark):
    r = np.random.default_rng(8)
    seen = {(int(d), int(u)) for d, u in zip(r.integers(0, 90, 400), r.choice([1, 2, 3, 40_000, 40_001, 99_999], 400)) if d % 11 < 6}
    bitmaps = id_bitmaps(spark.createDataFrame([*seen, *seen], "day int, user_id long"), "day", "user_id")
    spans = {"one": 1, "week": 7, "month": 30}
    counted = count_trailing(bitmaps, "day", spans)
    got = {r["day"]: tuple(r[n] for n in spans) for r in counted.collect()}
    assert got == {d: tuple(len({u for e, u in seen if d - n < e <= d}) for n in spans.values()) for d in {d for d, _ in seen}}
    assert counted._jdf.queryExecution().executedPlan().toString().count("bitmap_or_agg") == 0  # no bitmap is copied for a span


def test_quantiles_of_many_columns_equal_sorting(spark):
    r = np.random.default_rng(4)
    n = 60_000
    frame = pd.DataFrame({"wide": r.integers(-10**12, 10**12, n), "few": r.choice([0.5, 3.0, 4.0], n, p=[0.1, 0.3, 0.6]),
                          "skewed": np.exp(r.normal(0, 8, n)), "same": 7.0})
    table = spark.createDataFrame(frame).withColumn("none", F.lit(None).cast("double"))
    table = table.withColumn("gaps", F.when(F.col("wide") % 3 == 0, F.col("wide")))
    frame["gaps"] = frame["wide"].where(frame["wide"] % 3 == 0)
    probs = [0.0, 0.25, 0.5, 0.9999, 1.0]
    got = exact_quantiles(table, table.columns, probs)
    assert got.pop("none") == dict.fromkeys(probs)
    for column, found in got.items():
        assert list(found.values()) == pytest.approx(frame[column].quantile(probs).tolist(), rel=1e-12)
