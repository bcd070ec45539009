"""Read landed text files, plain or zipped, as numbered lines.

Files are independent, so the work spreads over them. Texts are read as streams and leave a task in
batches of ``LINES_PER_BATCH`` lines; only the bytes of one file are held at a time.
"""

from __future__ import annotations

import io
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The pandas functions are shipped by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_BATCH = 20_000


def _archive_problem(data: bytes) -> str | None:
    """Why the zip archive can't be read whole, or None."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            damaged = archive.testzip()
        return damaged and f"damaged member {damaged}"
    except Exception as error:  # zlib and zipfile raise many kinds for damaged bytes
        return str(error) or type(error).__name__


def _texts(data: bytes):
    """(member, byte stream) of every text in a file; nothing for an archive that can't be read whole."""
    if data[:2] != b"PK":
        yield "", io.BytesIO(data)
    elif _archive_problem(data) is None:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            for member in archive.infolist():
                if not member.is_dir():
                    yield member.filename, archive.open(member)


def archive_lines(files: DataFrame, any_line_end: bool = True) -> DataFrame:
    """Every text line of ``files`` (file, content): file, member, line_no, line.

    Content that starts with ``PK`` is a zip archive, each member a text; other content is one text with
    member ''. LF, CRLF and a lone CR end a line, or only LF if ``any_line_end`` is false; the rest of the
    line stays as found. Archives that can't be read give no rows: see ``unreadable_archives``.
    """
    def explode(batches):
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                for member, stream in _texts(bytes(content or b"")):
                    text = io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline=None if any_line_end else "\n")
                    start = 1
                    while lines := [line.removesuffix("\n") for _, line in zip(range(LINES_PER_BATCH), text)]:
                        yield pd.DataFrame({"file": file, "member": member, "line_no": range(start, start + len(lines)), "line": lines})
                        start += len(lines)

    return files.select("file", "content").mapInPandas(explode, "file string, member string, line_no bigint, line string")


def archive_texts(files: DataFrame) -> DataFrame:
    """How many texts each of ``files`` (file, content) holds: file, n_texts. A plain file is one text, an unreadable archive none."""
    def count(batches):
        for batch in batches:
            yield pd.DataFrame({"file": batch["file"], "n_texts": [sum(1 for _ in _texts(bytes(c or b""))) for c in batch["content"]]})

    return files.select("file", "content").mapInPandas(count, "file string, n_texts bigint")


def unreadable_archives(files: DataFrame) -> DataFrame:
    """The zip archives among ``files`` (file, content) that can't be read whole: file, problem."""
    def check(batches):
        for batch in batches:
            found = [(f, _archive_problem(bytes(c))) for f, c in zip(batch["file"], batch["content"])]
            yield pd.DataFrame([r for r in found if r[1] is not None], columns=["file", "problem"])

    return files.where(F.substring("content", 1, 2) == F.lit(b"PK")).select("file", "content").mapInPandas(
        check, "file string, problem string")


def read_landing_folder(spark: SparkSession, path: str, glob: str = "*.{dat,zip,ZIP}") -> DataFrame:
    """The files under ``path`` matching ``glob`` as file, file_time and content (at most 2 GB each)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
            .select(F.col("path").alias("file"), F.col("modificationTime").alias("file_time"), "content"))


def read_text_drops(spark: SparkSession, path: str, glob: str = "*.{dat,zip,ZIP}") -> DataFrame:
    """All lines of the landed files under ``path``: (file, line_no, line); lines end at LF only.

    For a zip archive, ``file`` is ``<archive>!<member>``.
    """
    lines = archive_lines(read_landing_folder(spark, path, glob), any_line_end=False)
    return lines.select(F.when(F.col("member") == "", F.col("file")).otherwise(F.concat_ws("!", "file", "member")).alias("file"),
                        "line_no", "line")
