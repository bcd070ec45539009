"""Import of exported archives, the refresh job run twice, taste factors and the drift grid."""

import io
import os
import threading
import zipfile
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from reelstat.plans import report
from reelstat.plans.refresh import import_archives, refresh
from reelstat.session import scratch_dir
from reelstat.sources.tables import read_movie_lines, read_movies, read_rating_lines, read_ratings


def test_import_of_archives(spark):
    # Made-up exports for the test: a zip with both texts, a later plain catalogue, and a cut-off zip.
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("x/ratings.dat", "1::10::4::100\n1::10::4::100\njunk\n2::11::3.5::200\n")
        z.writestr("x/movies.dat", "10::Old (1990)::Drama\n::\n")
        z.writestr("x/notes.txt", "1::10::4::100\n")
    day = datetime(2008, 1, 1)
    files = spark.createDataFrame([("a.zip", day, packed.getvalue()), ("b/movies.dat", day, b"10::New (1990)::Drama|War\n"),
                                   ("cut.zip", day, packed.getvalue()[:50])], "file string, file_time timestamp, content binary")
    out = scratch_dir(spark, "import-test")
    got = sorted(tuple(r) for r in import_archives(files, out).collect())
    first = (1, 10, 4.0, 100, "New (1990)", "Drama|War")
    assert got == [("a.zip", "x/ratings.dat", 1, *first), ("a.zip", "x/ratings.dat", 2, *first),
                   ("a.zip", "x/ratings.dat", 4, 2, 11, 3.5, 200, None, None)]
    sizes = {name: spark.read.parquet(os.path.join(out, name)).count() for name in ("unreadable", "rejected_ratings", "rejected_movies")}
    assert sizes == {"unreadable": 1, "rejected_ratings": 1, "rejected_movies": 1}


def test_a_second_refresh_changes_nothing(spark, odd):
    tables = [read(spark, odd) for read in (read_ratings, read_rating_lines, read_movies, read_movie_lines)]
    out = scratch_dir(spark, "refresh-test")
    first, again = (sorted(refresh(*tables, out).select("movie_id", "n", F.round("score", 9)).collect()) for _ in range(2))
    assert first == again and first


def test_report_tables_are_made_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)  # breaks if one table waits for the other to be written

    def table(session, data_dir):
        both.wait()
        return session.range(3)

    monkeypatch.setattr(report, "REPORT_TABLES", {"a": table, "b": table})
    assert [tuple(r)[:2] for r in report.write_report(spark, "", scratch_dir(spark, "report-test")).collect()] == [("a", 3), ("b", 3)]
