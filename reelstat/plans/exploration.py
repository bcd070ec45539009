"""Descriptive analyses of the rating log: counts, rankings, distributions and time.

Every analysis aggregates first and joins titles or years afterwards, on the small side:
per-movie work is done on the catalogue (bounded), per-rating work is a partial aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import elapsed_days, utc_year
from reelstat.operators.histogram import bin_layout, histogram, series_histograms
from reelstat.operators.moments import first_seen_mode, shape_columns
from reelstat.operators.ranking import global_rank, small_rank, top_k
from reelstat.plans.common import load, movie_years, rated
from reelstat.session import saved

FULL_YEARS = (1995, 2009)  # exclusive bounds: the first and last years are partial
ZOOM_YEARS = (1990, 2000)  # inclusive
MIN_SUPPORT = 20


# -- overview ---------------------------------------------------------------------------------

def overview_frame(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    years = movie_years(movies).select("movie_id", "prod_year")
    per_movie = rated(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    by_movie = per_movie.join(years, "movie_id", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        F.count("movie_id").alias("n_movies"),
        F.min("prod_year").cast("int").alias("min_prod_year"),
        F.max("prod_year").cast("int").alias("max_prod_year"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"))
    by_user = rated(ratings).select("user_id").distinct().agg(F.count("user_id").alias("n_users"))
    columns = ["n_ratings", "n_users", "n_movies", "min_prod_year", "max_prod_year", "first_ts", "last_ts"]
    # two rows of totals become one
    return by_movie.unionByName(by_user, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in columns])


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts and ranges: ratings, users, movies, production years, rating times."""
    return overview_frame(*load(spark, data_dir))


def rating_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ratings present (off-grid values included), ascending, with their counts."""
    ratings, _ = load(spark, data_dir)
    counts = rated(ratings).groupBy("rating").agg(F.count("*").alias("n"))
    return small_rank(counts, [F.col("rating").asc()]).select("rating", "n", "rank")


# -- production years ---------------------------------------------------------------------------

def _production_year_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    years = movie_years(movies).where(F.col("prod_year").isNotNull()).select("movie_id", "prod_year")
    per_movie = rated(ratings).groupBy("movie_id").agg(F.count("*").alias("n"))
    return per_movie.join(years, "movie_id").groupBy("prod_year").agg(F.sum("n").alias("n"))


def top_production_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten production years whose movies received the most ratings."""
    counts = _production_year_counts(*load(spark, data_dir))
    return top_k(counts, 10, [F.col("n").desc(), F.col("prod_year").asc()]).select("rank", "prod_year", "n")


def ratings_by_production_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per production year, with the 1990-2000 zoom marked."""
    counts = _production_year_counts(*load(spark, data_dir))
    lo, hi = ZOOM_YEARS
    return counts.select("prod_year", "n", F.col("prod_year").between(lo, hi).alias("in_zoom"))


# -- rating years -------------------------------------------------------------------------------

def year_counts(ratings: DataFrame) -> DataFrame:
    rows = rated(ratings).where(F.col("ts").isNotNull())
    return rows.groupBy(utc_year("ts").alias("rate_year")).agg(F.count("*").alias("n"))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings given in each UTC calendar year, ranked by volume."""
    ratings, _ = load(spark, data_dir)
    return small_rank(year_counts(ratings), [F.col("n").desc(), F.col("rate_year").asc()]) \
        .select("rate_year", "n", "rank")


def _full_years(ratings: DataFrame) -> DataFrame:
    lo, hi = FULL_YEARS
    return year_counts(ratings).where((F.col("rate_year") > lo) & (F.col("rate_year") < hi))


def volume_ratio_frame(ratings: DataFrame) -> DataFrame:
    return _full_years(ratings).agg(F.max("n").alias("max_n"), F.min("n").alias("min_n")) \
        .withColumn("ratio", F.col("max_n").cast("double") / F.col("min_n"))


def yearly_volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest over quietest full year (1996-2008), unrounded."""
    ratings, _ = load(spark, data_dir)
    return volume_ratio_frame(ratings)


def yearly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of yearly counts over the full years."""
    ratings, _ = load(spark, data_dir)
    pts = _full_years(ratings).select(F.col("rate_year").cast("double").alias("x"), F.col("n").cast("double").alias("y"))
    agg = pts.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                  F.count("*").alias("n_years"))
    enough = F.col("n_years") >= 2
    return agg.select(F.when(enough, F.col("slope")).alias("slope"),
                      F.when(enough, F.col("intercept")).alias("intercept"), "n_years")


def rating_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal bins over the rating year, the chart behind the yearly volume view."""
    ratings, _ = load(spark, data_dir)
    rows = rated(ratings).where(F.col("ts").isNotNull()).select(utc_year("ts").alias("rate_year"))
    return histogram(rows, "rate_year", 30)


# -- rating distribution ---------------------------------------------------------------------------

def rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, first-seen mode, sample sd, skewness and Pearson kurtosis of ratings."""
    ratings, _ = load(spark, data_dir)
    rows = rated(ratings)
    # Ratings have a small value domain, so the exact percentile's per-value map stays tiny.
    stats = rows.agg(F.percentile("rating", 0.5).alias("median"), *shape_columns("rating"))
    mode = first_seen_mode(rows, "rating", "row_id").collect()[0]["mode"]
    return stats.withColumn("mode", F.lit(mode).cast("double")).select(
        "mean", "median", "mode", "sd", "skewness", "kurtosis")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings in 10 bins and ratings rounded half to even in 5 bins."""
    ratings, _ = load(spark, data_dir)
    rows = rated(ratings).select("rating", F.bround("rating", 0).alias("rounded"))
    return series_histograms([("raw", rows, "rating", 10), ("rounded", rows, "rounded", 5)])


# -- movies --------------------------------------------------------------------------------------

def movie_counts(ratings: DataFrame) -> DataFrame:
    return rated(ratings).groupBy("movie_id").agg(F.count("*").alias("n"))


def movie_popularity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie: 50 linear bins and 200 bins on a log10 scale."""
    ratings, _ = load(spark, data_dir)
    counts = movie_counts(ratings).select("n", F.log10("n").alias("log_n")).cache()
    return series_histograms([("linear", counts, "n", 50), ("log10", counts, "log_n", 200)])


def _titled(df: DataFrame, movies: DataFrame) -> DataFrame:
    return df.join(movies.select("movie_id", "title"), "movie_id", "left")


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated movies with titles (grouped by id; titles repeat)."""
    ratings, movies = load(spark, data_dir)
    top = top_k(movie_counts(ratings), 10, [F.col("n").desc(), F.col("movie_id").asc()])
    return _titled(top, movies).select("rank", "movie_id", "title", "n")


def movie_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per rating count: the ten smallest counts and the ten commonest."""
    ratings, _ = load(spark, data_dir)
    freq = movie_counts(ratings).groupBy(F.col("n").alias("number_of_ratings")) \
        .agg(F.count("*").alias("number_of_movies")).cache()
    smallest = top_k(freq, 10, [F.col("number_of_ratings").asc()]).withColumn("list", F.lit("smallest"))
    commonest = top_k(freq, 10, [F.col("number_of_movies").desc(), F.col("number_of_ratings").asc()]) \
        .withColumn("list", F.lit("commonest"))
    cols = ["list", "rank", "number_of_ratings", "number_of_movies"]
    return smallest.select(cols).unionByName(commonest.select(cols))


def _best_and_worst(ratings: DataFrame, movies: DataFrame, min_n: int) -> DataFrame:
    per_movie = rated(ratings).groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"),
                                                      F.count("*").alias("n"))
    if min_n > 1:
        per_movie = per_movie.where(F.col("n") >= min_n)
    per_movie = per_movie.cache()
    best = top_k(per_movie, 10, [F.col("mean_rating").desc(), F.col("movie_id").asc()]).withColumn("side", F.lit("best"))
    worst = top_k(per_movie, 10, [F.col("mean_rating").asc(), F.col("movie_id").asc()]).withColumn("side", F.lit("worst"))
    both = best.unionByName(worst)
    return _titled(both, movies).select("side", "rank", "movie_id", "title", "mean_rating", "n")


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest and ten lowest mean ratings, no minimum support."""
    return _best_and_worst(*load(spark, data_dir), min_n=1)


def best_and_worst_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best and ten worst movies among those with at least 20 ratings."""
    return _best_and_worst(*load(spark, data_dir), min_n=MIN_SUPPORT)


def movie_production_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production year parsed from every catalogue title."""
    _, movies = load(spark, data_dir)
    return movie_years(movies).select("movie_id", "title", "prod_year")


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rated movie: title, year, count, mean, sd, first/last time, raters."""
    ratings, movies = load(spark, data_dir)
    per_movie = rated(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("sd_rating"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.count_distinct("user_id").alias("n_users"))
    years = movie_years(movies).select("movie_id", "title", "prod_year")
    return per_movie.join(years, "movie_id", "left").select(
        "movie_id", "title", "prod_year", "n", "mean_rating",
        F.when(F.col("n") >= 2, F.col("sd_rating")).alias("sd_rating"), "first_ts", "last_ts", "n_users")


def head_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of the first six ratings in load order."""
    ratings, movies = load(spark, data_dir)
    first = ratings.select("row_id", "movie_id").orderBy("row_id").limit(6)
    return _titled(first, movies).select("row_id", "title")


# -- users ----------------------------------------------------------------------------------------

def user_counts(ratings: DataFrame) -> DataFrame:
    return rated(ratings).groupBy("user_id").agg(F.count("*").alias("n"))


def most_active_users_frame(ratings: DataFrame) -> DataFrame:
    ranked = global_rank(user_counts(ratings), [F.col("n").desc(), F.col("user_id").asc()])
    return ranked.select("user_id", "n", F.col("rank").cast("long").alias("rank"))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users ranked by their number of ratings (ties by the smaller id)."""
    ratings, _ = load(spark, data_dir)
    return most_active_users_frame(ratings)


def user_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per activity level, the ten commonest levels marked."""
    ratings, _ = load(spark, data_dir)
    freq = user_counts(ratings).groupBy(F.col("n").alias("number_of_ratings")) \
        .agg(F.count("*").alias("number_of_users")).cache()
    top = top_k(freq, 10, [F.col("number_of_users").desc(), F.col("number_of_ratings").asc()]) \
        .select("number_of_ratings", F.lit(True).alias("top10"))
    return freq.join(F.broadcast(top), "number_of_ratings", "left") \
        .select("number_of_ratings", "number_of_users", F.coalesce("top10", F.lit(False)).alias("top10"))


def user_means(ratings: DataFrame) -> DataFrame:
    return rated(ratings).groupBy("user_id").agg(F.avg("rating").alias("user_mean"))


def user_mean_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and kurtosis of per-user mean ratings, with their mean and sd."""
    ratings, _ = load(spark, data_dir)
    return user_means(ratings).agg(F.count("*").alias("n_users"), *shape_columns("user_mean")) \
        .select("n_users", "mean", "sd", "skewness", "kurtosis")


def user_mean_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and density of per-user means, with the normal curve at their moments."""
    ratings, _ = load(spark, data_dir)
    means = user_means(ratings).cache()
    row = means.agg(F.count("*").alias("users"), F.avg("user_mean").alias("mu"),
                    F.stddev_samp("user_mean").alias("sd"), F.min("user_mean").alias("lo"),
                    F.max("user_mean").alias("hi")).collect()[0]
    spark = ratings.sparkSession
    schema = "kind string, idx int, x double, n bigint, density double"
    if not row["users"]:
        return spark.createDataFrame([], schema)
    users, mu, sd, lo, hi = int(row["users"]), row["mu"], row["sd"], float(row["lo"]), float(row["hi"])
    w, first, _ = bin_layout(lo, hi, 30)
    bins = histogram(means, "user_mean", 30)
    density = (F.col("n") / F.lit(float(users * w))) if w else F.lit(None).cast("double")
    bin_rows = bins.select(F.lit("bin").alias("kind"), (F.col("bin") - F.lit(first)).cast("int").alias("idx"),
                           F.col("bin_center").alias("x"), "n", density.alias("density"))
    grid = spark.range(101).select(F.col("id").cast("int").alias("idx"))
    step = (hi - lo) / 100.0
    x = F.lit(lo) + F.col("idx") * F.lit(step)
    if sd:
        pdf = F.exp(-F.pow((x - F.lit(mu)) / F.lit(sd), 2) / 2) / (F.lit(sd) * F.sqrt(F.lit(2 * math.pi)))
    else:
        pdf = F.lit(None).cast("double")
    curve = grid.select(F.lit("curve").alias("kind"), "idx", x.alias("x"), F.lit(None).cast("long").alias("n"),
                        pdf.alias("density"))
    return bin_rows.unionByName(curve)


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: activity, distinct movies, mean, sd and rating time span."""
    ratings, _ = load(spark, data_dir)
    per_user = rated(ratings).groupBy("user_id").agg(
        F.count("*").alias("n"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"), F.stddev_samp("rating").alias("sd_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_user.select("user_id", "n", "n_movies", "mean_rating",
                           F.when(F.col("n") >= 2, F.col("sd_rating")).alias("sd_rating"),
                           "first_ts", "last_ts", elapsed_days("last_ts", "first_ts").alias("tenure_days"))


def time_since_first_frame(ratings: DataFrame) -> DataFrame:
    rows = ratings.where(F.col("ts").isNotNull()).select("row_id", "user_id", "ts")
    # A per-user minimum joined back instead of a window, so a heavy user's rows are not
    # sorted in one task. It is saved first, so that the join can split that user's partition.
    firsts = saved(rows.groupBy("user_id").agg(F.min("ts").alias("first_ts")), "first-ratings")
    return rows.join(firsts, "user_id").select(
        "row_id", "user_id", "ts", "first_ts", F.sqrt(elapsed_days("ts", "first_ts")).alias("days_rel"))


def time_since_first_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rating with a time, sqrt of days since the user's first rating."""
    ratings, _ = load(spark, data_dir)
    return time_since_first_frame(ratings)


def formatted_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-ready overview text: thousands separators and the volume ratio as a percent."""
    ratings, movies = load(spark, data_dir)
    ov = overview_frame(ratings, movies).collect()[0]
    ratio = volume_ratio_frame(ratings).collect()[0]["ratio"]
    row = spark.createDataFrame([(int(ov["n_ratings"]), int(ov["n_users"]), int(ov["n_movies"]), ratio)],
                                "a bigint, b bigint, c bigint, r double")
    pct = F.concat((F.bround("r", 0) * 100).cast("long").cast("string"), F.lit("%"))
    return row.select(F.format_number("a", 0).alias("n_ratings_text"), F.format_number("b", 0).alias("n_users_text"),
                      F.format_number("c", 0).alias("n_movies_text"), pct.alias("ratio_pct_text"))

