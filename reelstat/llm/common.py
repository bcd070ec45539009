"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn labels from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def bounded_sample(labelled: DataFrame, bound: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``bound`` rows, chosen by a hash of their id, so reruns choose the same rows.

    Tables with at most ``bound`` rows are returned whole.
    """
    n = labelled.count()
    if n <= bound:
        return labelled
    size = 1 << 50  # fine enough for a few rows of any table
    return labelled.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(size)) < F.lit(bound * size // n))


def ranges(lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Indices of ranges that have these lengths and end at these places, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)


def byte_groups(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds at most ``most`` bytes in each, or a single row."""
    for b in batches:
        sizes = b.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + b.num_rows + 1]
        start = 0
        while start < b.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
            yield b.slice(start, end - start)
            start = end


ARROW = {"double": pa.float64(), "int": pa.int32(), "bigint": pa.int64(), "string": pa.string(),
         "array<int>": pa.list_(pa.int32())}


def map_texts(docs: DataFrame, keep: list[str], new: dict[str, str],
              each: Callable[[list[str | None]], list[list]]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and new ones that ``each`` computes from a list of whole texts.

    ``new`` maps the names of the new columns to their types. ``each`` sees one Arrow batch at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            got = [pa.array(v, ARROW[t]) for v, t in zip(each(b.column(b.num_columns - 1).to_pylist()), new.values())]
            yield pa.RecordBatch.from_arrays([*b.columns[:len(keep)], *got], names=[*keep, *new])

    rows = docs.select(*keep, F.col("text").alias("whole text"))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return rows.mapInArrow(run, ", ".join([*types, *(f"`{n}` {t}" for n, t in new.items())]))
