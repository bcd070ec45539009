"""Whole jobs over landed data: import of exported archives, and the refresh of catalogue and model."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import bias_model as bm
from reelstat.plans.common import load, publish, rated
from reelstat.plans.ingest import MOVIE_TEXT, RATING_TEXT, append_rating_drops_job, merge_catalog, text_name
from reelstat.plans.quality import CONTENT
from reelstat.session import saved, scratch_dir
from reelstat.sources.archives import archive_lines, unreadable_archives
from reelstat.sources.lines import (classify_movie_lines, classify_rating_lines, quarantined_lines, valid_movie_rows,
                                    valid_rating_rows)
from reelstat.sources.tables import read_movie_lines, read_rating_lines, read_table


def import_archives(files: DataFrame, out_dir: str) -> DataFrame:
    """Import exported files (file, file_time, content), zipped or plain; returns the joined rating table.

    Lines of texts named ratings.dat and movies.dat are validated; the last valid line of a movie, by file,
    member and line number, names it. Writes below ``out_dir``, which must be new: ``unreadable`` (archives
    that can't be read), ``rejected_ratings`` and ``rejected_movies`` (lines with a reason), ``ratings``,
    ``movies``, and ``rating_titles``, the result.
    """
    publish(unreadable_archives(files), "unreadable", os.path.join(out_dir, "unreadable"))
    lines = saved(archive_lines(files).withColumn("name", text_name()).where(F.col("name").isin(RATING_TEXT, MOVIE_TEXT))
                  .join(files.select("file", "file_time"), "file"), "export-lines")
    # a line's origin is its file and member together
    lines = lines.withColumn("file", F.struct("file", "member"))
    origin = [F.col("file.file").alias("file"), F.col("file.member").alias("member"), "line_no"]

    def write(rows: DataFrame, table: str, *columns: str) -> DataFrame:
        return publish(rows.select(*origin, *columns), table, os.path.join(out_dir, table))

    rating_lines = classify_rating_lines(lines.where(F.col("name") == RATING_TEXT))
    movie_lines = classify_movie_lines(lines.where(F.col("name") == MOVIE_TEXT))
    write(quarantined_lines(rating_lines), "rejected_ratings", "line", "reason")
    write(quarantined_lines(movie_lines), "rejected_movies", "line", "reason")
    ratings = write(valid_rating_rows(rating_lines), "ratings", "user_id", "movie_id", "rating", "ts")
    last = valid_movie_rows(movie_lines).groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres"), F.struct("file", "line_no")).alias("last"))
    movies = publish(last.select("movie_id", "last.title", "last.genres"), "movies", os.path.join(out_dir, "movies"))
    joined = ratings.join(movies, "movie_id", "left").select(
        "file", "member", "line_no", "user_id", "movie_id", "rating", "ts", "title", "genres")
    return publish(joined, "rating_titles", os.path.join(out_dir, "rating_titles"))


def import_rating_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid ratings of the landed exports with the titles and genres that the exports give."""
    return import_archives(read_table(spark, data_dir, "landed_files"), out_dir or scratch_dir(spark, "import"))


def refresh(ratings: DataFrame, rating_lines: DataFrame, movies: DataFrame, movie_lines: DataFrame, out_dir: str) -> DataFrame:
    """Take in new drops and catalogue updates, refit the model on the whole log, and score the catalogue.

    ``out_dir/log`` is the appended rating log, to which each line goes once however often the job runs or
    stops. Every run writes its other tables to a folder of its own, ``out_dir/runs/<id>``: ``catalogue``,
    ``rejected_movies``, ``model`` (mu, movie and user biases), and last ``scores``, the result. Ratings
    delivered twice count once.
    """
    spark = ratings.sparkSession
    run_dir = os.path.join(out_dir, "runs", uuid.uuid4().hex)
    log = append_rating_drops_job(spark, ratings, rating_lines, os.path.join(out_dir, "log"))
    updates = classify_movie_lines(movie_lines)
    publish(quarantined_lines(updates), "rejected_movies", os.path.join(run_dir, "rejected_movies"))
    catalogue = publish(merge_catalog(movies, valid_movie_rows(updates)), "catalogue", os.path.join(run_dir, "catalogue"))

    bm.BiasEstimator().fit(saved(rated(log).select(*CONTENT).distinct(), "distinct-ratings")).save(os.path.join(run_dir, "model"))
    model = bm.BiasModel.load(spark, os.path.join(run_dir, "model"))
    bias = F.coalesce("b_i", F.lit(0.0))
    scores = catalogue.join(model.items, "movie_id", "left").select(
        "movie_id", "title", "genres", F.coalesce("n", F.lit(0).cast("long")).alias("n"), bias.alias("b_i"),
        (F.lit(model.mu) + bias).alias("score"))
    return publish(scores, "scores", os.path.join(run_dir, "scores"))


def refresh_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The updated catalogue with each movie's number of ratings, bias and score."""
    ratings, movies = load(spark, data_dir)
    return refresh(ratings, read_rating_lines(spark, data_dir), movies, read_movie_lines(spark, data_dir),
                   out_dir or scratch_dir(spark, "refresh"))
