"""Streaming jobs. Each reads a landing folder with a declared schema, keeps its progress in
``checkpoint_dir`` and writes under ``out_dir``; running it again (after a stop, or over the
same files) leaves the outputs unchanged, because the file source remembers processed files
and every sink is idempotent per micro-batch. ``trigger(availableNow=True)`` processes what
has landed and stops, which suits scheduled runs; a long-running deployment would use a
processing-time trigger with the same code.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import utc_date
from reelstat.operators import bias_model as bm
from reelstat.plans.quality import ROW_CHECKS, SPAN_END, SPAN_START
from reelstat.functions.columns import on_rating_grid
from reelstat.sources.lines import (classify_movie_lines, classify_rating_lines, quarantined_lines,
                                    valid_movie_rows, valid_rating_rows)
from reelstat.sources.tables import MOVIE_LINES_SCHEMA, RATING_LINES_SCHEMA, RATINGS_SCHEMA
from reelstat.streaming import sinks

VALID_SCHEMA = "file string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"
QUARANTINE_SCHEMA = "file string, line_no bigint, line string, reason string"
SCORED_SCHEMA = ("file string, line_no bigint, user_id bigint, movie_id bigint, rating double, pred double, "
                 "error double")
CATALOG_SCHEMA = "movie_id bigint, title string, genres string, source string, _line_no bigint"
MAX_TS = 253402300799  # 9999-12-31T23:59:59Z; larger values are not epoch seconds
LATE_SECONDS = 30 * 86400
ANY_AGE = "36500d"  # files keep their modification time when copied, so old ones land as well
BATCH_SIZE = str(256 << 20)  # bytes of a micro-batch: its fixed cost is then paid by size, not for every small file
PREFIX_CHUNK = 100000  # row ids per chunk of the running-maximum scan


def _stream(spark: SparkSession, landing_dir: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The landed files, whatever their age, oldest first.

    A batch takes ``BATCH_SIZE`` of them, however small they are, or ``files_per_trigger`` files if that is given.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_SIZE)
    return reader.option(*limit).parquet(landing_dir)


def _run(query_builder, checkpoint_dir: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# -- rating drops ---------------------------------------------------------------------------------

def ingest_rating_drops_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                               files_per_trigger: int | None = None):
    """Validate landed rating files; valid rows to ``out_dir/ratings``, rejects to
    ``out_dir/quarantine``. Returns (valid, quarantine) as batch DataFrames.

    A line is known by its file and number, so a drop that lands again adds nothing.
    """
    lines = _stream(spark, landing_dir, RATING_LINES_SCHEMA, files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        for table, schema in (("ratings", VALID_SCHEMA), ("quarantine", QUARANTINE_SCHEMA)):
            batch = sinks.without_written(batch, os.path.join(out_dir, table), schema, batch_id, ["file", "line_no"])
        classified = classify_rating_lines(batch.dropDuplicates(["file", "line_no"])).cache()
        sinks.write_batch(valid_rating_rows(classified), os.path.join(out_dir, "ratings"), batch_id)
        sinks.write_batch(quarantined_lines(classified), os.path.join(out_dir, "quarantine"), batch_id)
        classified.unpersist()

    _run(lines.writeStream.foreachBatch(each), checkpoint_dir)
    return (sinks.read_appended(spark, os.path.join(out_dir, "ratings"), VALID_SCHEMA),
            sinks.read_appended(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_SCHEMA))


def score_rating_drops_stream(spark: SparkSession, landing_dir: str, model_dir: str, out_dir: str,
                              checkpoint_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Score landed rating lines, each once, with the saved model at ``model_dir`` (fitted once)."""
    model = bm.BiasModel.load(spark, model_dir)
    lines = _stream(spark, landing_dir, RATING_LINES_SCHEMA, files_per_trigger)
    valid = valid_rating_rows(classify_rating_lines(lines))
    # Stream-static joins: the bias tables are fixed while files land.
    scored = model.transform(valid).select("file", "line_no", "user_id", "movie_id", "rating", "pred",
                                           (F.col("rating") - F.col("pred")).alias("error"))
    table = os.path.join(out_dir, "scored")

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = sinks.without_written(batch, table, SCORED_SCHEMA, batch_id, ["file", "line_no"])
        sinks.write_batch(fresh.dropDuplicates(["file", "line_no"]), table, batch_id)

    _run(scored.writeStream.foreachBatch(each), checkpoint_dir)
    return sinks.read_appended(spark, table, SCORED_SCHEMA)


# -- catalogue updates ----------------------------------------------------------------------------

def merge_catalog_stream(spark: SparkSession, movies: DataFrame, landing_dir: str, out_dir: str,
                         checkpoint_dir: str) -> DataFrame:
    """Apply landed catalogue files to the catalogue, one snapshot per micro-batch.

    Each snapshot keeps the winning (file, line_no) of every movie, and an update replaces a
    row only when it comes later in (file, line_no) order, so the result does not depend on
    how files are grouped into batches, and replays leave it unchanged. Rejected lines go to
    ``out_dir/quarantine``, once each, even if their file lands again.
    """
    catalog_dir = os.path.join(out_dir, "catalog")
    base_dir = os.path.join(catalog_dir, "batch=-1")
    if not sinks.exists(spark, os.path.join(base_dir, "_SUCCESS")):
        movies.select("movie_id", "title", "genres", F.lit("base").alias("source"),
                      F.lit(None).cast("long").alias("_line_no")).write.mode("overwrite").parquet(base_dir)
    lines = _stream(spark, landing_dir, MOVIE_LINES_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = classify_movie_lines(batch).cache()
        rejected, quarantine = quarantined_lines(classified).dropDuplicates(["file", "line_no"]), os.path.join(out_dir, "quarantine")
        sinks.write_batch(sinks.without_written(rejected, quarantine, QUARANTINE_SCHEMA, batch_id, ["file", "line_no"]), quarantine, batch_id)
        updates = valid_movie_rows(classified)
        previous = sinks.latest_before(spark, catalog_dir, batch_id)
        current = spark.read.schema(CATALOG_SCHEMA).parquet(os.path.join(catalog_dir, f"batch={previous}"))
        latest = updates.groupBy("movie_id").agg(
            F.max_by(F.struct("title", "genres", "file", "line_no"), F.struct("file", "line_no")).alias("u"))
        merged = current.join(latest, "movie_id", "full_outer")
        newer = F.col("u").isNotNull() & (F.col("source").isNull() | (F.col("source") == "base")
                                          | (F.struct(F.col("u.file"), F.col("u.line_no"))
                                             > F.struct(F.col("source"), F.col("_line_no"))))
        snapshot = merged.select(
            "movie_id",
            F.when(newer, F.col("u.title")).otherwise(F.col("title")).alias("title"),
            F.when(newer, F.col("u.genres")).otherwise(F.col("genres")).alias("genres"),
            F.when(newer, F.col("u.file")).otherwise(F.col("source")).alias("source"),
            F.when(newer, F.col("u.line_no")).otherwise(F.col("_line_no")).alias("_line_no"))
        sinks.write_batch(snapshot, catalog_dir, batch_id)
        classified.unpersist()

    _run(lines.writeStream.foreachBatch(each), checkpoint_dir)
    return sinks.read_latest(spark, catalog_dir, CATALOG_SCHEMA).drop("_line_no")


# -- running statistics of the rating log -----------------------------------------------------------

def _complete_to_snapshots(agg: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Run a stateful aggregate in complete mode, writing each batch's full result."""
    _run(agg.writeStream.outputMode("complete").foreachBatch(
        lambda b, i: sinks.write_batch(b, table_dir, i)), checkpoint_dir)


def movie_running_stats_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Per-movie count, mean and last counted row id, kept in the state store."""
    ratings = _stream(spark, landing_dir, RATINGS_SCHEMA).where(F.col("rating").isNotNull())
    agg = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"),
                                          F.max("row_id").alias("last_row_id"))
    table = os.path.join(out_dir, "movie_stats")
    _complete_to_snapshots(agg, table, checkpoint_dir)
    snap = sinks.read_latest(spark, table, "movie_id bigint, n bigint, s double, last_row_id bigint")
    return snap.select("movie_id", "n", (F.col("s") / F.col("n")).alias("mean_rating"), "last_row_id")


def daily_volume_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Ratings per UTC day of rating time. No watermark: a row years late still counts."""
    ratings = _stream(spark, landing_dir, RATINGS_SCHEMA)
    days = ratings.where(F.col("ts").between(0, MAX_TS)).groupBy(utc_date("ts").alias("day")) \
        .agg(F.count("*").alias("n"))
    table = os.path.join(out_dir, "daily_volume")
    _complete_to_snapshots(days, table, checkpoint_dir)
    return sinks.read_latest(spark, table, "day date, n bigint")


def quality_counts_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Running counts of the five row-level quality checks."""
    ratings = _stream(spark, landing_dir, RATINGS_SCHEMA)
    r, ts = F.col("rating"), F.col("ts")
    flags = ratings.select(
        F.lit(1).alias("rows"), r.isNull().cast("int").alias("null_rating"),
        (r.isNotNull() & ~on_rating_grid(r)).cast("int").alias("rating_off_grid"),
        ts.isNull().cast("int").alias("null_ts"),
        (ts.isNotNull() & ((ts < SPAN_START) | (ts >= SPAN_END))).cast("int").alias("ts_outside_1995_2009"))
    agg = flags.groupBy().agg(*[F.sum(c).alias(c) for c in ROW_CHECKS])
    table = os.path.join(out_dir, "quality_counts")
    _complete_to_snapshots(agg, table, checkpoint_dir)
    snap = sinks.read_latest(spark, table, ", ".join(f"{c} bigint" for c in ROW_CHECKS))
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n_rows"))
                      for c in ROW_CHECKS])
    return snap.select(F.inline(pairs))


def item_bias_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     lam: float = bm.DEFAULT_LAMBDA) -> DataFrame:
    """Per-movie sufficient statistics kept in the state store; the biases are derived from
    the latest snapshot with the final global mean, so they equal a batch fit."""
    ratings = _stream(spark, landing_dir, RATINGS_SCHEMA).where(F.col("rating").isNotNull())
    agg = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    table = os.path.join(out_dir, "item_sums")
    _complete_to_snapshots(agg, table, checkpoint_dir)
    snap = sinks.read_latest(spark, table, "movie_id bigint, n bigint, s double")
    total = snap.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect()[0]
    if not total["n"]:
        return spark.createDataFrame([], "movie_id bigint, n bigint, mu double, b_i double")
    mu = float(total["s"]) / int(total["n"])
    return snap.select("movie_id", "n", F.lit(mu).alias("mu"),
                       ((F.col("s") - F.lit(mu) * F.col("n")) / (F.col("n") + F.lit(float(lam)))).alias("b_i"))


# -- late arrivals -----------------------------------------------------------------------------

def running_max_before(rows: DataFrame, carried: int | None) -> DataFrame:
    """``rows`` (row_id, ts) with ``max_seen_ts``: the largest ts of rows with smaller row_id,
    also counting ``carried`` (the maximum of earlier batches).

    A parallel prefix scan: rows are cut into chunks of consecutive row ids, each chunk is
    scanned by a window of bounded size, and the chunk maxima (a small table) give every
    chunk the maximum of all chunks before it.
    """
    chunked = rows.withColumn("_chunk", F.floor(F.col("row_id") / PREFIX_CHUNK))
    within = chunked.withColumn("_in", F.max("ts").over(
        Window.partitionBy("_chunk").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)))
    chunk_max = chunked.groupBy("_chunk").agg(F.max("ts").alias("_cmax"))
    # One row per chunk of 100,000 row ids: the scan over it is small.
    before = chunk_max.withColumn("_before", F.max("_cmax").over(
        Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))).select("_chunk", "_before")
    seen = F.greatest(F.col("_in"), F.col("_before"), F.lit(carried).cast("long"))
    return within.join(F.broadcast(before), "_chunk").withColumn("max_seen_ts", seen).drop("_chunk", "_in", "_before")


def late_arrivals(rows: DataFrame, carried: int | None = None) -> DataFrame:
    flagged = running_max_before(rows.where(F.col("ts").isNotNull()).select("row_id", "ts"), carried)
    return flagged.where(F.col("ts") < F.col("max_seen_ts") - F.lit(LATE_SECONDS)).select(
        "row_id", "ts", "max_seen_ts", ((F.col("max_seen_ts") - F.col("ts")) / F.lit(86400.0)).alias("lag_days"))


def late_arrivals_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Rows more than 30 days behind the newest time seen before them, batch by batch.

    The newest time seen so far is a one-row state written per batch next to the output, so
    a replayed batch starts from the same value.
    """
    ratings = _stream(spark, landing_dir, RATINGS_SCHEMA)
    state_dir, late_dir = os.path.join(out_dir, "max_seen"), os.path.join(out_dir, "late")

    def each(batch: DataFrame, batch_id: int) -> None:
        previous = sinks.latest_before(spark, state_dir, batch_id)
        carried = None
        if previous is not None:
            carried = spark.read.parquet(os.path.join(state_dir, f"batch={previous}")).collect()[0]["m"]
        rows = batch.select("row_id", "ts").cache()
        sinks.write_batch(late_arrivals(rows, carried), late_dir, batch_id)
        newest = rows.agg(F.max("ts").alias("m")).collect()[0]["m"]
        best = max([v for v in (carried, newest) if v is not None], default=None)
        sinks.write_batch(spark.createDataFrame([(best,)], "m bigint"), state_dir, batch_id)
        rows.unpersist()

    _run(ratings.writeStream.foreachBatch(each), checkpoint_dir)
    return sinks.read_appended(spark, late_dir, "row_id bigint, ts bigint, max_seen_ts bigint, lag_days double")
