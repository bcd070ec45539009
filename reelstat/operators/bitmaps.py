"""Exact distinct counts that can be merged: one bit per id in bitmaps of 32,768 ids.

A count of distinct users can't be added up over days, but bitmaps can be joined by "or". So the table is
read once for its daily bitmaps, and counts for any span of days, or with rows that arrive later, come from
these alone. Ids should be dense, as running numbers are; every id far from all others costs a bitmap of 4 KB.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The Arrow function is shipped by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDS = 32768  # of a bitmap
NEVER = -(1 << 40)


def id_bitmaps(rows: DataFrame, day: str, number: str) -> DataFrame:
    """The distinct ids of each day: ``day``, bucket and bits, one row per day and range of ids.

    The short rows are dealt first, so each bitmap is built by one task and none of 4 KB is sent.
    """
    placed = rows.select(day, F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("at"))
    return placed.repartition(day, "bucket").groupBy(day, "bucket").agg(F.bitmap_construct_agg("at").alias("bits"))


def merge_bitmaps(first: DataFrame, second: DataFrame) -> DataFrame:
    """The bitmaps of both tables as one; ids that both hold on a day count once."""
    return _joined(first.unionByName(second), first.columns[0])


def _joined(bitmaps: DataFrame, day: str) -> DataFrame:
    return bitmaps.groupBy(day, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def trailing_bitmaps(bitmaps: DataFrame, day: str, days: int) -> DataFrame:
    """For every day the ids of the ``days`` days that end with it; ``day`` is a number.

    Spans are doubled while they fit, and the last step joins two that may overlap. So a bitmap is copied
    about twice for each doubling, not once for each day of the span.
    """
    length = 1
    while length < days:
        step = min(length, days - length)
        later = bitmaps.withColumn(day, F.col(day) + step)
        bitmaps, length = _joined(bitmaps.unionByName(later), day), length + step
    return bitmaps


def count_ids(bitmaps: DataFrame, day: str, name: str) -> DataFrame:
    """The number of distinct ids of each day."""
    return bitmaps.groupBy(day).agg(F.sum(F.bitmap_count("bits")).alias(name))


def _span_changes(spans: list[int]):
    """From bitmaps sorted by bucket and day: by how much the ids seen in a span that ends with a day change on that day."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, last, changes = None, None, Counter()

        def end(span: int, ids: np.ndarray) -> None:
            days, counts = np.unique(last[ids], return_counts=True)
            for day, n in zip(days.tolist(), counts.tolist()):
                if day != NEVER:
                    changes[span, day + span] -= n

        def finished() -> Iterator[pa.RecordBatch]:
            for span in spans if bucket is not None else []:
                end(span, np.arange(IDS))
            found = [(span, day, n) for (span, day), n in changes.items()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["span", "day", "change"])

        for batch in batches:
            for now, day, bits in zip(*(batch.column(n).to_pylist() for n in ("bucket", "day", "bits"))):
                if now != bucket:
                    yield from finished()
                    bucket, last, changes = now, np.full(IDS, NEVER), Counter()
                ids = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))
                for span in spans:
                    back = ids[last[ids] + span < day]  # they had left the span, or are new
                    end(span, back)
                    changes[span, day] += len(back)
                last[ids] = day
        yield from finished()
    return run


def count_trailing(bitmaps: DataFrame, day: str, spans: dict[str, int]) -> DataFrame:
    """For every day with bitmaps, the number of distinct ids in each span of days that ends with it; ``day`` is a number.

    An id enters a span when it is seen and leaves it that many days after it was last seen. So one pass over the
    bitmaps of a bucket serves all spans, and only changes by day are added up. ``spans`` names the columns.
    """
    changes = (bitmaps.where("bucket is not null").select("bucket", F.col(day).cast("long").alias("day"), "bits")
               .repartition("bucket").sortWithinPartitions("bucket", "day")
               .mapInArrow(_span_changes(list(spans.values())), "span long, day long, change long")
               .groupBy("day").agg(*[F.sum(F.when(F.col("span") == n, F.col("change")).otherwise(0)).alias(name) for name, n in spans.items()]))
    to_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # at most a few rows for each day of the calendar
    counts = changes.select(F.col("day").alias("_day"), *[F.sum(name).over(to_day).alias(name) for name in spans])
    return bitmaps.select(day).distinct().join(counts, F.col(day) == F.col("_day")).drop("_day")
