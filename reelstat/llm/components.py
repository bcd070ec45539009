"""Connected components of links, and whole groups of rows from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import checkpointed, saved


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``least``, the smallest ``b`` linked to each ``a``.

    The minima are written first, so that the join can split the partition of an ``a`` with many links.
    """
    return links.join(saved(links.groupBy("a").agg(F.min("b").alias("least")), "least-links"), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Return node and component, the smallest node reachable, for every node that ``links`` (a, b) join to a smaller one.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest one it knows, then its smaller neighbours and itself. Each round halves the depth, more
    or less, and is saved, so a lost executor costs one round.
    """
    stars = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = saved(_with_least(both).where("b > a")
                      .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "larger-links")
        small = _with_least(large)
        stars = checkpointed(small.select("a", F.col("least").alias("b")).unionByName(
            small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
        now = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "key", rows: int = 100_000
                 ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Tables of about ``rows`` rows that never cut a group, with the starts and sizes of its groups of two or more.

    The batches must come sorted by ``key``. The last group of a table waits for the next batch.
    """
    held: list[pa.RecordBatch] = []

    def groups(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        keys = table.column(key).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(starts, append=len(keys))
        return table, starts[sizes > 1], sizes[sizes > 1]

    waiting = 0
    for b in batches:
        if not b.num_rows:
            continue
        held.append(b)
        waiting += b.num_rows
        if waiting < rows:
            continue
        keys = b.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # where the last group of this batch starts
        if last == 0:
            continue
        yield groups(pa.Table.from_batches([*held[:-1], b.slice(0, last)]))
        held, waiting = [b.slice(last)], b.num_rows - last
    if held:
        yield groups(pa.Table.from_batches(held))
