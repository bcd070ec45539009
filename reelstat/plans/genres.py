"""Genre analyses. Genres are a '|'-separated text per movie.

Ratings are aggregated per movie (or per movie and rating value) first; labels are split on
the catalogue, and only the small per-movie aggregates are exploded into labels. So the
largest genre (a third of all ratings, say) never gathers raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import NO_GENRES, genre_tokens
from reelstat.operators.loess import loess
from reelstat.plans.common import load, publish, rated

WHISKER = 1.5


def movie_labels(movies: DataFrame) -> DataFrame:
    """One row per (movie, distinct label); tokens exactly as written, '' included."""
    return movies.select("movie_id", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))


def _rated_movie_ids(ratings: DataFrame) -> DataFrame:
    return ratings.select("movie_id").distinct()


def vocabulary_frame(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    used = movies.join(_rated_movie_ids(ratings), "movie_id")
    return movie_labels(used).groupBy("genre").agg(F.count("*").alias("n_movies"))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre labels of the rated movies, with how many movies carry each."""
    return vocabulary_frame(*load(spark, data_dir))


def vocabulary_patterns(ratings: DataFrame, movies: DataFrame) -> list[str]:
    """The vocabulary without '' as a list. It is bounded by the catalogue's labels."""
    rows = vocabulary_frame(ratings, movies).where(F.col("genre") != "").select("genre").collect()
    return sorted(r["genre"] for r in rows)


def _movie_sums(ratings: DataFrame) -> DataFrame:
    return rated(ratings).groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))


def genre_stats_frame(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per_genre = _movie_sums(ratings).join(movie_labels(movies), "movie_id") \
        .groupBy("genre").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return per_genre.select("genre", "n", (F.col("s") / F.col("n")).alias("avg_rating"))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per genre token; a rating counts once per label of its movie."""
    return genre_stats_frame(*load(spark, data_dir))


def _pattern_matches(genres: str, labels: list[str]):
    return F.filter(F.array(*[F.lit(x) for x in labels]), lambda l: F.regexp_like(F.col(genres), l))


def genre_stats_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre means and counts where a rating belongs to every vocabulary label that matches
    anywhere inside its genres text (read as a regular expression)."""
    ratings, movies = load(spark, data_dir)
    labels = vocabulary_patterns(ratings, movies)
    if not labels:
        return spark.createDataFrame([], "genre string, n bigint, avg_rating double")
    matched = movies.select("movie_id", F.explode(_pattern_matches("genres", labels)).alias("genre"))
    per_genre = _movie_sums(ratings).join(matched, "movie_id").groupBy("genre") \
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return per_genre.select("genre", "n", (F.col("s") / F.col("n")).alias("avg_rating"))


def genre_label_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie, label) pairs where the label matches as a pattern or as a whole token."""
    ratings, movies = load(spark, data_dir)
    labels = vocabulary_patterns(ratings, movies)
    if not labels:
        return spark.createDataFrame([], "movie_id bigint, genre string, by_pattern boolean, by_token boolean")
    tokens = genre_tokens("genres")
    hits = F.filter(F.array(*[F.lit(x) for x in labels]),
                    lambda l: F.regexp_like(F.col("genres"), l) | F.array_contains(tokens, l))
    pairs = movies.select("movie_id", "genres", F.explode(hits).alias("genre"))
    return pairs.select("movie_id", "genre", F.regexp_like(F.col("genres"), F.col("genre")).alias("by_pattern"),
                        F.array_contains(genre_tokens("genres"), F.col("genre")).alias("by_token"))


def explode_rating_genres(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A table with one row per rating and genre token position of its movie (pos from 1)."""
    ratings, movies = load(spark, data_dir)
    tokens = movies.select("movie_id", F.posexplode(genre_tokens("genres")).alias("p", "genre"))
    rows = rated(ratings).join(tokens, "movie_id").select(
        "row_id", (F.col("p") + 1).cast("int").alias("pos"), "user_id", "movie_id", "rating", "genre")
    return publish(rows, "rating-genres", out_dir)


def genre_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of ratings per genre label, ranked by mean, with the overall mean."""
    ratings, movies = load(spark, data_dir)
    rows = rated(ratings)
    overall = rows.agg(F.avg("rating").alias("m")).collect()[0]["m"]
    # Ratings have a small value domain: (movie, value) counts are a compact summary.
    per_value = (rows.groupBy("movie_id", "rating").agg(F.count("*").alias("c"))
                 .join(movie_labels(movies), "movie_id")
                 .groupBy("genre", "rating").agg(F.sum("c").alias("c"))).cache()
    boxes = per_value.groupBy("genre").agg(
        F.percentile("rating", [0.25, 0.5, 0.75], F.col("c")).alias("q"),
        F.sum("c").alias("n"), (F.sum(F.col("rating") * F.col("c")) / F.sum("c")).alias("mean"))
    boxes = boxes.select("genre", "n", "mean", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - F.lit(WHISKER) * iqr, F.col("q3") + F.lit(WHISKER) * iqr
    r = F.col("rating")
    whiskers = per_value.join(boxes, "genre").groupBy("genre").agg(
        F.min(F.when(r >= lo_fence, r)).alias("lower_whisker"),
        F.max(F.when(r <= hi_fence, r)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((r < lo_fence) | (r > hi_fence), F.col("c"))), F.lit(0)).cast("long").alias("n_outliers"))
    out = boxes.join(whiskers, "genre")
    # One row per genre: the ranking window runs over the label vocabulary only.
    out = out.withColumn("mean_rank", F.row_number().over(Window.orderBy("mean", "genre")).cast("int"))
    return out.select("genre", "mean_rank", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "n_outliers", "mean", F.lit(overall).cast("double").alias("overall_mean"))


def genre_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre mean rating smoothed against genre size (span 0.8), without the no-genre label."""
    stats = genre_stats_frame(*load(spark, data_dir)).where(F.col("genre") != NO_GENRES)
    points = stats.select(F.lit(0).alias("g"), "genre", F.col("n").cast("double").alias("x"),
                          F.col("avg_rating").alias("y"), "n", "avg_rating")
    fitted = loess(points, group="g", x="x", y="y", span=0.8, key="genre")
    return fitted.select("genre", F.col("x").cast("long").alias("n"), F.col("y").alias("avg_rating"), "smooth")
