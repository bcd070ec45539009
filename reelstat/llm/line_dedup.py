"""Delete passages that an earlier document already has, whole lines at a time.

A passage is a run of lines with at least a given number of words. Lines that many texts share say little, but such a
run is rare, so its hash brings together the documents that overlap: each document and the first one that has
the run. Every such pair is aligned by a patience diff over the lines that occur once in both, and then by
runs, for passages that moved or repeat. The aligned blocks are deleted from the later document. Lines
are compared by 128-bit digests, so chance matches of run hashes delete nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import read
from reelstat.session import saved

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among the 64-bit numbers


def shortest_runs(offsets: np.ndarray, words: np.ndarray, hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """First line, last line and hash of the shortest runs of at least ``min_words`` words.

    Text i has the lines ``offsets[i]`` to ``offsets[i + 1]``. A run may start or end at any line, but
    never leaves its text. The hash is a polynomial in the hashes of the lines.
    """
    n = len(words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    line = np.arange(n)
    last = np.searchsorted(total, total[:-1] + min_words) - 1  # of the run that starts at each line
    first = np.searchsorted(total, total[1:] - min_words, "right") - 1  # of the run that ends at each line
    starts, ends = np.concatenate([line, first]), np.concatenate([last, line])
    inside = (starts >= 0) & (ends < n)
    starts, ends = starts[inside], ends[inside]
    inside = text[starts] == text[ends]
    starts, ends = np.unique(np.stack([starts[inside], ends[inside]]), axis=1)
    power = np.cumprod(np.full(n + 1, BASE, np.uint64))
    back = np.cumprod(np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * power[:n])])
    return starts, ends, ((sums[ends + 1] - sums[starts]) * back[starts]).view(np.int64)


def patience_blocks(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Common blocks of two lists of lines, as ranges of ``b``.

    Lines that occur once in both are matched where their order agrees, by the longest rising series, and every
    match grows up and down as far as the lines agree.
    """
    once = {line: i for i, line in enumerate(a)}
    in_a, in_b = Counter(a), Counter(b)
    matches = [(once[line], j) for j, line in enumerate(b) if in_b[line] == 1 and in_a.get(line) == 1]
    tops: list[int] = []  # the least end of a rising series of each length
    last: list[int] = []  # which match that is
    before = []
    for n, (i, _) in enumerate(matches):
        at = bisect_left(tops, i)
        before.append(last[at - 1] if at else -1)
        tops[at:at + 1], last[at:at + 1] = [i], [n]
    series, n = [], last[-1] if last else -1
    while n >= 0:
        series.append(matches[n])
        n = before[n]
    blocks: list[tuple[int, int]] = []
    for i, j in reversed(series):
        if blocks and j < blocks[-1][1]:
            continue  # inside the block before
        start, floor = j, blocks[-1][1] if blocks else 0
        while start > floor and i - (j - start) > 0 and a[i - (j - start) - 1] == b[start - 1]:
            start -= 1
        end = j + 1
        while end < len(b) and i + end - j < len(a) and a[i + end - j] == b[end]:
            end += 1
        blocks.append((start, end))
    return blocks


def _split(digests: bytes) -> list[bytes]:
    return [digests[i:i + 16] for i in range(0, len(digests), 16)]


def _runs(words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    starts, ends, _ = shortest_runs(np.array([0, len(words)]), words, np.zeros(len(words), np.int64), min_words)
    return list(zip(starts.tolist(), (ends + 1).tolist()))


@lru_cache(16)
def _known_runs(digests: bytes, words: bytes, min_words: int) -> set[bytes]:
    return {digests[16 * i:16 * j] for i, j in _runs(np.frombuffer(words, np.int32), min_words)}


def aligned_lines(a: tuple[bytes, np.ndarray], b: tuple[bytes, np.ndarray], min_words: int) -> np.ndarray:
    """Which lines of ``b`` lie in blocks of at least ``min_words`` words that ``a`` has; both are (digests, words of each line)."""
    gone = np.zeros(len(b[1]), bool)
    for start, end in patience_blocks(_split(a[0]), _split(b[0])):
        if b[1][start:end].sum() >= min_words:
            gone[start:end] = True
    if not gone.all():  # what is left: passages in another order, and those whose lines repeat
        known = _known_runs(a[0], a[1].astype(np.int32).tobytes(), min_words)
        for start, end in _runs(b[1], min_words):
            if b[0][16 * start:16 * end] in known:
                gone[start:end] = True
    return gone


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Return sort_id, version and gone (a mark for every line) for documents that lose lines.

    ``docs`` has sort_id, version and text. Blank lines are no part of a run and are never marked.
    """
    words = lambda line: F.size(F.filter(F.split(line, "[ \\t-\\r]+"), lambda w: w != ""))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        F.trim(line).alias("line"), i.alias("number"))), lambda n: n["line"] != "")
    lines = F.transform(lines, lambda n: F.struct(n["number"].alias("number"), words(n["line"]).alias("words"),
                                                  F.md5(n["line"]).alias("digest")))
    table = saved(docs.where("text is not null").select("sort_id", "version", lines.alias("lines")).select(
        "sort_id", "version", "lines.number", "lines.words", F.unhex(F.array_join("lines.digest", "")).alias("digests")), "lines")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            column = b.column("words")
            offsets = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(np.int64)
            hashes = np.frombuffer(b"".join(b.column("digests").to_pylist()), np.int64)[::2]
            starts, _, run = shortest_runs(offsets, column.flatten().to_numpy(), hashes, min_words)
            at = pa.array(np.searchsorted(offsets, starts, "right") - 1)
            yield pa.RecordBatch.from_arrays([b.column("sort_id").take(at), b.column("version").take(at), pa.array(run)],
                                             names=["sort_id", "version", "run"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sides = [list(zip(b.column(f"{s}digests").to_pylist(), [np.array(w) for w in b.column(f"{s}words").to_pylist()])) for s in ("first_", "")]
            marks = []
            for first, later, number in zip(*sides, b.column("number").to_pylist()):
                gone = np.zeros(number[-1] + 1, bool)
                gone[np.array(number)[aligned_lines(first, later, min_words)]] = True
                marks.append(np.packbits(gone).tobytes())
            yield pa.RecordBatch.from_arrays([b.column("sort_id"), b.column("version"), pa.array(marks, pa.binary())],
                                             names=["sort_id", "version", "marks"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = [np.unpackbits(np.bitwise_or.reduce([np.frombuffer(m, np.uint8) for m in found])).astype(bool)
                     for found in b.column("marks").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("sort_id"), b.column("version"), pa.array(marks, pa.list_(pa.bool_()))],
                                             names=["sort_id", "version", "gone"])

    runs = saved(table.select("sort_id", "version", "words", "digests").mapInArrow(cut, "sort_id long, version long, run long"), "runs")
    doc = F.struct("sort_id", "version")
    first = runs.groupBy("run").agg(F.min(doc).alias("first"), F.max(doc).alias("last")).where("first < last")
    pairs = saved(runs.join(saved(first.select("run", "first"), "repeated-runs"), "run").where(F.col("first") < doc)
                  .select("sort_id", "version", "first").distinct(), "overlapping-documents")
    # repeated rows are one document, so any of them stands for all
    texts = table.dropDuplicates(["sort_id", "version"])
    firsts = texts.select(doc.alias("first"), F.col("words").alias("first_words"), F.col("digests").alias("first_digests"))
    needed = saved(firsts.join(pairs.select("first").distinct(), "first", "left_semi"), "first-documents")
    both = pairs.join(needed, "first").join(texts, ["sort_id", "version"])
    marked = both.select("sort_id", "version", "number", "words", "digests", "first_words", "first_digests").mapInArrow(
        align, "sort_id long, version long, marks binary")
    return marked.groupBy("sort_id", "version").agg(F.collect_set("marks").alias("marks")).mapInArrow(
        join, "sort_id long, version long, gone array<boolean>")


def delete_repeated_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Return all columns of ``docs`` (doc_id, text, ...), with repeated passages gone from text, and lines_deleted.

    A run of lines is deleted if it has at least ``min_words`` words and an earlier document, by doc_id,
    has it as well. Null ids count as the earliest. Repeated rows are one document and lose
    the same lines; rows that share only their id are ordered by a hash of their text. Null and empty
    texts stay as they are. Blank lines stay, unless nothing else is left: then the text is empty. A column
    lines_deleted of ``docs`` is replaced.
    """
    keyed = docs.withColumns({"line dedup id": F.coalesce("doc_id", F.lit(-(1 << 63))), "line dedup text": F.xxhash64("text")})
    gone = repeated_lines(keyed.select(F.col("line dedup id").alias("sort_id"), F.col("line dedup text").alias("version"), "text"), min_words)
    gone = gone.toDF("line dedup id", "line dedup text", "line dedup gone")
    dropped = F.col("line dedup gone")
    lines = F.split("text", "\n")
    left = F.filter(F.zip_with(lines, dropped, lambda line, out: F.when(~F.coalesce(out, F.lit(False)), line)), lambda line: line.isNotNull())
    kept = F.array_join(left, "\n")
    kept = F.when(F.trim(F.translate(kept, "\n\t\r", "   ")) == "", "").otherwise(kept)
    text = F.when(dropped.isNull(), F.col("text")).otherwise(kept)
    return (keyed.join(gone, ["line dedup id", "line dedup text"], "left")
            .withColumns({"text": text, "lines_deleted": F.when(dropped.isNull(), 0).otherwise(F.size(lines) - F.size(left))})
            .select(*[c for c in docs.columns if c != "lines_deleted"], "lines_deleted"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents have, and how many lines went."""
    return delete_repeated_lines(read(spark, data_dir, "documents", "doc_id", "text"))
