"""Jobs over the raw text drops: typed rows, quarantine, catalogue merge, log append."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.plans.common import publish
from reelstat.session import finished, scratch_dir, written_once
from reelstat.sources.archives import archive_lines, archive_texts, unreadable_archives
from reelstat.sources.lines import (classify_movie_lines, classify_rating_lines, quarantined_lines,
                                    valid_movie_rows, valid_rating_rows)
from reelstat.sources.tables import read_movie_lines, read_movies, read_rating_lines, read_ratings, read_table

SECONDS_PER_DAY = 86400.0
LATE_DAYS = 30


RATING_TEXT, MOVIE_TEXT = "ratings.dat", "movies.dat"  # the texts of an export that hold data


def text_name() -> Column:
    """The name of a line's text, without folders: of its archive member, or of the file itself."""
    return F.substring_index(F.when(F.col("member") == "", F.col("file")).otherwise(F.col("member")), "/", -1)


def report_files(files: DataFrame) -> DataFrame:
    """One row per exported file (file, file_time, content): file, is_archive, readable and counts of its texts and lines.

    Texts named ratings.dat and movies.dat are validated line by line; lines of other texts count in
    n_lines only. All counts of an unreadable archive are 0.
    """
    kinds = files.select("file", "file_time", F.coalesce(F.substring("content", 1, 2) == F.lit(b"PK"), F.lit(False)).alias("is_archive"))
    # what each line is takes one pass; both kinds of lines are judged by the same rules as at import
    lines = archive_lines(files).withColumn("name", text_name()).join(kinds, "file")
    lines = lines.withColumn("kind", F.when(F.col("name") == RATING_TEXT, "rating").when(F.col("name") == MOVIE_TEXT, "movie"))
    ratings = classify_rating_lines(lines.where("kind = 'rating'")).select("file", F.lit("rating").alias("kind"), "reason")
    movies = classify_movie_lines(lines.where("kind = 'movie'")).select("file", F.lit("movie").alias("kind"), "reason")
    others = lines.where("kind is null").select("file", "kind", F.lit(None).cast("string").alias("reason"))
    valid = F.col("reason").isNull()
    counts = ratings.unionByName(movies).unionByName(others).groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if((F.col("kind") == "rating") & valid).alias("n_ratings"),
        F.count_if((F.col("kind") == "movie") & valid).alias("n_movies"), F.count("reason").alias("n_rejected"))
    read = kinds.join(unreadable_archives(files), "file", "left").join(archive_texts(files), "file", "left").join(counts, "file", "left")
    return read.select("file", "is_archive", F.col("problem").isNull().alias("readable"),
                       *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_texts", "n_lines", "n_ratings", "n_movies", "n_rejected")])


def scan_archive_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every text line of the landed exports, zipped or plain, with its file, archive member and number.

    Archives that can't be read are reported, with the problem, in ``out_dir/unreadable``.
    """
    files = read_table(spark, data_dir, "landed_files")
    publish(unreadable_archives(files), "unreadable", os.path.join(out_dir or scratch_dir(spark, "archive-scan"), "unreadable"))
    return archive_lines(files)


def _write_typed(classified: DataFrame, rows: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write typed rows to ``out_dir/rows`` and rejected lines to ``out_dir/quarantine``; return the rows."""
    out_dir = out_dir or scratch_dir(rows.sparkSession, name)
    publish(quarantined_lines(classified), "quarantine", os.path.join(out_dir, "quarantine"))
    return publish(rows, name, os.path.join(out_dir, "rows"))


def ingest_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid rating lines as typed rows (file, line_no, user_id, movie_id, rating, ts).

    Writes the tables ``rows`` and ``quarantine`` below ``out_dir``.
    """
    classified = classify_rating_lines(read_rating_lines(spark, data_dir))
    return _write_typed(classified, valid_rating_rows(classified), "typed-ratings", out_dir)


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating lines with the first rule each breaks."""
    return quarantined_lines(classify_rating_lines(read_rating_lines(spark, data_dir)))


def landed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every landed export whether it could be read, and how many of its lines were accepted or rejected."""
    return report_files(read_table(spark, data_dir, "landed_files"))


def ingest_movie_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue update lines as typed rows, parsed with the three-field rule, usable ids only.

    Writes the tables ``rows`` and ``quarantine`` below ``out_dir``.
    """
    classified = classify_movie_lines(read_movie_lines(spark, data_dir))
    return _write_typed(classified, valid_movie_rows(classified), "typed-movies", out_dir)


def quarantine_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue update lines that cannot become a movie row, with the reason."""
    return quarantined_lines(classify_movie_lines(read_movie_lines(spark, data_dir)))


def merge_catalog(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert parsed updates into the catalogue: the last update by (file, line_no) wins.

    The winner per movie is a ``max_by`` aggregate, so each update file is read once and no
    window sorts the updates. Re-running with the same updates gives the same catalogue.
    """
    order = F.struct("file", "line_no")
    latest = updates.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres", "file"), order).alias("u"))
    merged = movies.select("movie_id", "title", "genres").join(latest, "movie_id", "full_outer")
    return merged.select(
        "movie_id",
        F.coalesce(F.col("u.title"), F.col("title")).alias("title"),
        F.when(F.col("u").isNotNull(), F.col("u.genres")).otherwise(F.col("genres")).alias("genres"),
        F.coalesce(F.col("u.file"), F.lit("base")).alias("source"))


def merge_movie_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue table after applying every valid update line."""
    merged = merge_catalog(read_movies(spark, data_dir), ingest_movie_lines(spark, data_dir))
    return publish(merged, "movie-catalog", out_dir)


def late_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines that landed more than 30 days after the rating was given."""
    classified = classify_rating_lines(read_rating_lines(spark, data_dir))
    lag = (F.unix_micros("file_time") / F.lit(1e6) - F.col("ts")) / F.lit(SECONDS_PER_DAY)
    return (classified.where(F.col("reason").isNull())
            .select("file", "line_no", "user_id", "movie_id", "ts", lag.alias("lag_days"))
            .where(F.col("lag_days") > LATE_DAYS))


def unknown_movies_in_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines whose movie is neither in the catalogue nor in its updates."""
    catalog_ids = merge_movie_catalog(spark, data_dir).select("movie_id")
    return ingest_rating_lines(spark, data_dir).join(catalog_ids, "movie_id", "left_anti") \
        .select("file", "line_no", "user_id", "movie_id", "rating", "ts")


# -- exactly-once append of rating drops -------------------------------------------------------

def _committed_runs(spark: SparkSession, table_dir: str) -> list[str]:
    commits = os.path.join(table_dir, "_commits")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(commits)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jvm_path)]
    return sorted(name for name in names if name.startswith("run=")
                  and _path_exists(spark, os.path.join(commits, name, "_SUCCESS")))


def processed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files recorded by committed runs (one row per file)."""
    runs = _committed_runs(spark, table_dir)
    if not runs:
        return spark.createDataFrame([], "file string")
    paths = [os.path.join(table_dir, "_commits", r) for r in runs]
    return spark.read.schema("file string").parquet(*paths)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended rating table: base rows plus the rows of every committed run."""
    base = finished(spark, os.path.join(table_dir, "base"))
    runs = _committed_runs(spark, table_dir)
    if not runs:
        return base
    parts = [os.path.join(table_dir, "rows", r) for r in runs]
    return base.unionByName(spark.read.schema(base.schema).parquet(*parts))


def append_rating_drops_job(spark: SparkSession, ratings: DataFrame, lines: DataFrame, table_dir: str) -> DataFrame:
    """Append the valid lines of not yet processed files to the rating table at ``table_dir``.

    Commit protocol: a run writes its rows and quarantine under ``run=<id>`` and only then
    writes the list of its files under ``_commits/run=<id>``. Readers and later runs see
    committed runs only, those whose list of files was written to its end, so a run that dies
    part way leaves nothing visible and its files are picked up again; a re-run over the same drops finds every file recorded and adds
    nothing. Each (file, line_no) therefore appears exactly once.
    """
    written_once(spark, os.path.join(table_dir, "base"), lambda: ratings.select(
        F.lit("ratings").alias("source"), F.col("row_id").alias("ref"), "user_id", "movie_id", "rating", "ts"))
    done = processed_files(spark, table_dir)
    fresh = lines.join(done, "file", "left_anti")
    classified = classify_rating_lines(fresh).cache()
    files = classified.select("file").distinct()
    if files.limit(1).count() > 0:
        run = f"run={uuid.uuid4().hex}"
        valid_rating_rows(classified).select(
            F.col("file").alias("source"), F.col("line_no").alias("ref"), "user_id", "movie_id", "rating", "ts") \
            .write.parquet(os.path.join(table_dir, "rows", run))
        quarantined_lines(classified).write.parquet(os.path.join(table_dir, "quarantine", run))
        files.write.parquet(os.path.join(table_dir, "_commits", run))
    classified.unpersist()
    return read_appended(spark, table_dir)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def append_rating_drops(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The rating log with every valid drop line appended once (source, ref keyed)."""
    table_dir = table_dir or scratch_dir(spark, "appended-ratings")
    return append_rating_drops_job(spark, read_ratings(spark, data_dir), read_rating_lines(spark, data_dir), table_dir)
