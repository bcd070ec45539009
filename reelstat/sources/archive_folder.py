"""A data source for folders of landed texts, plain or zipped: ``spark.read.format("archived_texts")``.

A zip archive's directory names its members and where they lie, so every member is read by a task of its own, and
a large archive is unpacked by several tasks. Small texts share a task. Files of any size are read as streams.
"""

from __future__ import annotations

import fnmatch
import io
import sys
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reelstat.session import saved

# The data source is shipped by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES = "file string, member string, line_no bigint, line string"
CHECKS = "file string, member string, problem string"
SMALL = 32 << 20  # bytes of text that one task takes on together


@dataclass
class Texts(InputPartition):
    """Texts of one task: (file, member), with '' for a plain file and None for an archive that has no readable directory."""
    texts: list[tuple[str, str | None]] = field(default_factory=list)
    size: int = 0


def _open(path: str):
    from pyarrow import fs

    files, inner = fs.FileSystem.from_uri(path)
    return files.open_input_file(inner)


class TextReader(DataSourceReader):
    """Reads lines, or with the option ``check`` only tries whether every text can be read."""

    def __init__(self, options: dict):
        self.path, self.glob = options["path"], options.get("glob", "*")
        self.check = options.get("check", "false") == "true"

    def _files(self) -> Iterator[tuple[str, int]]:
        from pyarrow import fs

        files, inner = fs.FileSystem.from_uri(self.path)
        scheme = self.path.removesuffix("/").removesuffix(inner.removesuffix("/"))
        for found in sorted(files.get_file_info(fs.FileSelector(inner, recursive=True)), key=lambda f: f.path):
            if found.is_file and fnmatch.fnmatchcase(found.base_name, self.glob):
                yield scheme + found.path, found.size

    def partitions(self) -> list[Texts]:
        out, shared = [], Texts()
        for file, size in self._files():
            texts = [(file, "", size)]
            with _open(file) as data:
                if data.read(2) == b"PK":
                    try:
                        texts = [(file, m.filename, m.file_size) for m in zipfile.ZipFile(data).infolist() if not m.is_dir()]
                    except Exception:  # damaged directories raise many kinds of errors; a task reports them
                        texts = [(file, None, 0)]
            for name, member, length in texts:
                if length >= SMALL:
                    out.append(Texts([(name, member)], length))
                    continue
                if shared.size + length > SMALL:
                    out.append(shared)
                    shared = Texts()
                shared.texts.append((name, member))
                shared.size += length
        return [*out, shared]

    def read(self, partition: Texts) -> Iterator[pa.RecordBatch]:
        for file, member in partition.texts:
            number, problem = 0, None
            try:
                with _open(file) as data:
                    stream = data if member == "" else zipfile.ZipFile(data).open(member or "")
                    if self.check:
                        while stream.read(1 << 20):
                            pass
                    else:
                        text = io.TextIOWrapper(stream, encoding="utf-8", errors="replace")
                        while lines := [line.removesuffix("\n") for _, line in zip(range(20_000), text)]:
                            yield pa.RecordBatch.from_pydict({"file": [file] * len(lines), "member": [member] * len(lines),
                                                              "line_no": range(number + 1, number + len(lines) + 1), "line": lines})
                            number += len(lines)
            except Exception as error:  # the same
                problem = str(error) or type(error).__name__
            if self.check:
                yield pa.RecordBatch.from_pydict({"file": [file], "member": pa.array([member], pa.string()),
                                                  "problem": pa.array([problem], pa.string())})


class ArchivedTexts(DataSource):
    """Options: ``path`` (a folder, with its scheme), ``glob`` for file names, and ``check``."""

    @classmethod
    def name(cls) -> str:
        return "archived_texts"

    def schema(self) -> str:
        return CHECKS if self.options.get("check", "false") == "true" else LINES

    def reader(self, schema) -> TextReader:
        return TextReader(dict(self.options))


def read_archive_folder(spark: SparkSession, path: str, glob: str = "*") -> tuple[DataFrame, DataFrame]:
    """All lines (file, member, line_no, line) of the texts below ``path``, and the unreadable files (file, problem).

    ``path`` names its file system, as in ``file:///data``. LF, CRLF and a lone CR end a line. A file with a
    member that can't be read gives no lines, so every text is first read once to find out.
    """
    spark.dataSource.register(ArchivedTexts)
    texts = spark.read.format("archived_texts").option("glob", glob)
    bad = saved(texts.option("check", "true").load(path).where("problem is not null")
                .groupBy("file").agg(F.min("problem").alias("problem")), "unreadable-files")
    return texts.option("check", "false").load(path).join(bad, "file", "left_anti").select("file", "member", "line_no", "line"), bad
