"""Years far away, half-written commits, and drops that land late or twice."""

import os
import time

from pyspark.sql import functions as F

from reelstat.functions.columns import utc_year
from reelstat.plans.ingest import append_rating_drops_job, quarantine_movie_lines
from reelstat.session import scratch_dir
from reelstat.sources.tables import read_movie_lines, read_movies, read_rating_lines, read_ratings
from reelstat.streaming import jobs, sinks


def test_years_of_any_timestamp(spark):
    stamps = [(0, 1970), (951_782_400, 2000), (-1, 1969), (1_200_000_000_000_000, 38_028_616)]
    got = spark.createDataFrame([(s,) for s, _ in stamps], "ts long").select("ts", utc_year("ts").alias("y")).collect()
    assert [r["y"] for r in got][:3] == [1970, 2000, 1969]
    assert abs(got[3]["y"] - (1970 + stamps[3][0] / 31_556_952)) <= 1


def test_append_ignores_a_commit_that_was_not_finished(spark, sf001):
    table, lines = scratch_dir(spark, "append-test"), read_rating_lines(spark, sf001)
    one = lines.groupBy().agg(F.min("file")).first()[0]
    half = os.path.join(table, "_commits", "run=died")  # what a run leaves that ends while it writes
    lines.where(F.col("file") == one).select("file").distinct().write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    got = append_rating_drops_job(spark, read_ratings(spark, sf001), lines, table)
    assert got.where(F.col("source") == one).count() > 0
    assert got.groupBy("source", "ref").count().where("count > 1").count() == 0


def test_old_and_repeated_drops_are_read_once(spark, sf001):
    base = scratch_dir(spark, "landing-test")
    landing, out, checkpoint = (os.path.join(base, n) for n in ("landing", "out", "checkpoint"))
    lines = read_rating_lines(spark, sf001)
    one = lines.where(F.col("file") == lines.groupBy().agg(F.min("file")).first()[0])
    one.coalesce(1).write.parquet(landing)
    month_ago = time.time() - 30 * 86_400
    for name in os.listdir(landing):
        os.utime(os.path.join(landing, name), (month_ago, month_ago))
    one.limit(1).withColumn("file", F.lit("landing/new.dat")).coalesce(1).write.mode("append").parquet(landing)
    first = sum(t.count() for t in jobs.ingest_rating_drops_stream(spark, landing, out, checkpoint))
    one.coalesce(1).write.mode("append").parquet(landing)
    again = sum(t.count() for t in jobs.ingest_rating_drops_stream(spark, landing, out, checkpoint))
    assert first == again > 1


def test_catalogue_updates_that_land_again_change_nothing(spark, sf001):
    base = scratch_dir(spark, "catalogue-test")
    landing, out, checkpoint = (os.path.join(base, n) for n in ("landing", "out", "checkpoint"))
    rejected = quarantine_movie_lines(spark, sf001)
    found = []
    for _ in range(2):
        read_movie_lines(spark, sf001).coalesce(1).write.mode("append").parquet(landing)
        catalogue = jobs.merge_catalog_stream(spark, read_movies(spark, sf001), landing, out, checkpoint)
        kept = sinks.read_appended(spark, os.path.join(out, "quarantine"), jobs.QUARANTINE_SCHEMA)
        found.append((sorted(map(tuple, catalogue.collect())), sorted(map(tuple, kept.collect()))))
    assert found[0] == found[1]
    assert found[0][1] == sorted(map(tuple, rejected.collect())) != []


def test_many_small_files_share_a_batch(spark, sf001):
    base = scratch_dir(spark, "small-files-test")
    landing, out, checkpoint = (os.path.join(base, n) for n in ("landing", "out", "checkpoint"))
    lines = read_rating_lines(spark, sf001).limit(300)
    lines.repartition(30).write.parquet(landing)
    valid, rejected = jobs.ingest_rating_drops_stream(spark, landing, out, checkpoint)
    assert valid.count() + rejected.count() == 300
    assert [n for n in os.listdir(os.path.join(out, "ratings")) if n.startswith("batch=")] == ["batch=0"]
