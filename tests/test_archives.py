"""Text drops read from plain and zipped files give back every line exactly."""

import io
import os
import tempfile
import zipfile

from reelstat.plans.ingest import (ingest_movie_lines, ingest_rating_lines, quarantine_movie_lines, quarantine_rating_lines,
                                    report_files)
from reelstat.sources.archive_folder import TextReader, read_archive_folder
from reelstat.sources.archives import archive_lines, read_text_drops, unreadable_archives
from reelstat.sources.lines import classify_rating_lines
from pyspark.sql import functions as F


def test_plain_and_zipped_drops_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="reelstat-drops-")
    # Made-up rating lines for the test, with a header, a BOM, a CR and a blank line.
    plain = ["﻿UserID::MovieID::Rating::Timestamp", "1::10::4::1100000000\r", "", "2::20::3.5::1100000100"]
    zipped = ["3::30::5::1100000200", "bad line"]
    with open(os.path.join(folder, "drop-0001.dat"), "w", encoding="utf-8") as f:
        f.write("\n".join(plain) + "\n")
    with zipfile.ZipFile(os.path.join(folder, "drop-0002.zip"), "w") as z:
        z.writestr("ratings.dat", "\n".join(zipped) + "\n")
    lines = read_text_drops(spark, folder)
    got = {(os.path.basename(r["file"]), r["line_no"]): r["line"] for r in lines.collect()}
    want = {("drop-0001.dat", i + 1): text for i, text in enumerate(plain)}
    want.update({("drop-0002.zip!ratings.dat", i + 1): text for i, text in enumerate(zipped)})
    assert got == want
    typed = classify_rating_lines(lines.withColumn("file_time", F.lit("2008-01-01").cast("timestamp")))
    reasons = sorted((r["reason"] or "valid") for r in typed.collect())
    assert reasons == ["bad_number", "blank", "field_count", "valid", "valid", "valid"]


def test_lines_of_archives_and_plain_files(spark):
    # Made-up exports for the test: all line ends, a folder, an empty text, and a cut-off archive.
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("ml/", "")
        z.writestr("ml/a.dat", "one\r\ntwo\rthree\n\n four\u2028\f")
        z.writestr("ml/empty.txt", "")
    whole = packed.getvalue()
    files = spark.createDataFrame([("x.ZIP", whole), ("cut.zip", whole[:60]), ("plain.dat", "\ufeffa\n".encode()), ("none.dat", b"")],
                                  "file string, content binary")
    got = sorted(tuple(r) for r in archive_lines(files).collect())
    assert got == [("plain.dat", "", 1, "\ufeffa"), ("x.ZIP", "ml/a.dat", 1, "one"), ("x.ZIP", "ml/a.dat", 2, "two"),
                   ("x.ZIP", "ml/a.dat", 3, "three"), ("x.ZIP", "ml/a.dat", 4, ""), ("x.ZIP", "ml/a.dat", 5, " four\u2028\f")]
    assert [r["file"] for r in unreadable_archives(files).collect()] == ["cut.zip"]


def made_up_exports():
    """Made-up exports for the test: a plain text, an archive, one with a damaged member, and one that is cut off."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("ml/", "")
        z.writestr("ml/ratings.dat", "1::10::4::1100000000\r\n2::20::NA::1100000100\r3::30::5::1100000200")
        z.writestr("ml/movies.dat", "10::Some Film (1999)::Drama\n::No Id::\n")
        z.writestr("README.txt", "hello\n")
    whole = packed.getvalue()
    damaged = whole.replace(b"hello", b"jello")
    return {"a.zip": whole, "damaged.zip": damaged, "cut.ZIP": whole[:100], "movies.dat": b"20::Other (2000)::\n", "none.dat": b""}


def test_folder_is_read_member_by_member(spark):
    folder = tempfile.mkdtemp(prefix="reelstat-archives-")
    exports = made_up_exports()
    for name, content in exports.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    lines, bad = read_archive_folder(spark, f"file://{folder}")
    table = spark.createDataFrame(list(exports.items()), "file string, content binary")
    got = sorted((os.path.basename(r["file"]), *r[1:]) for r in lines.collect())
    assert got == sorted(map(tuple, archive_lines(table).collect())) and len(got) == 7
    assert {os.path.basename(r["file"]) for r in bad.collect()} == {"damaged.zip", "cut.ZIP"}
    assert read_archive_folder(spark, f"file://{folder}", "*.dat")[0].count() == 1


def test_large_members_have_tasks_of_their_own(monkeypatch):
    folder = tempfile.mkdtemp(prefix="reelstat-archives-")
    with zipfile.ZipFile(os.path.join(folder, "big.zip"), "w", zipfile.ZIP_DEFLATED) as z:
        for name, size in (("a", 40 << 20), ("b", 33 << 20), ("c", 10), ("d", 10)):
            z.writestr(name, "x" * size)
    parts = TextReader({"path": f"file://{folder}"}).partitions()
    assert [[member for _, member in p.texts] for p in parts] == [["a"], ["b"], ["c", "d"]]


def test_report_of_files(spark):
    table = spark.createDataFrame(list(made_up_exports().items()), "file string, content binary").withColumn(
        "file_time", F.lit("2010-01-01").cast("timestamp"))
    assert {r["file"]: tuple(r[1:]) for r in report_files(table).collect()} == {
        "a.zip": (True, True, 3, 6, 2, 1, 2), "damaged.zip": (True, False, 0, 0, 0, 0, 0), "cut.ZIP": (True, False, 0, 0, 0, 0, 0),
        "movies.dat": (False, True, 1, 1, 0, 1, 0), "none.dat": (False, True, 1, 0, 0, 0, 0)}


def test_ingest_writes_rows_and_quarantine(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="reelstat-ingest-"), "job")
    for name, ingest, quarantine in (("r", ingest_rating_lines, quarantine_rating_lines), ("m", ingest_movie_lines, quarantine_movie_lines)):
        rows = ingest(spark, odd, f"{out}/{name}")
        for table, want in (("rows", rows), ("quarantine", quarantine(spark, odd))):
            got = spark.read.parquet(f"{out}/{name}/{table}")
            assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
