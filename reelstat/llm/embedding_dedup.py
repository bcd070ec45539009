"""Near-duplicate embeddings by cross-polytope hashing, with every candidate pair verified.

A vector is turned by random sign flips and fast Hadamard transforms. Its hash is the axis it then
lies closest to. Two such hashes make a bucket of a table; the runner-up axis of either hash gives two
more buckets to probe. Vectors that share a bucket are compared exactly, whole groups at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import read
from reelstat.llm.components import connected_components, whole_groups
from reelstat.session import checkpointed

BLOCK = 1024  # vectors of a bucket that are compared with as many others in one task


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of the rows, whose length is a power of two."""
    n, d = x.shape
    step = 1
    while step < d:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
        step *= 2
    return x


def bucket_keys(x: np.ndarray, tables: int, seed: int = 11) -> np.ndarray:
    """Three buckets per table for every row: the closest axes, and either hash's runner-up."""
    n, size = x.shape
    d = 1 << max(1, (size - 1).bit_length())
    random = np.random.default_rng([seed, d])
    padded = np.zeros((n, d))
    padded[:, :size] = x
    keys = []
    for table in range(tables):
        axes = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], d)) / np.sqrt(d)
            two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size_of = np.take_along_axis(turned, two, 1)
            order = np.argsort(-np.abs(size_of), axis=1, kind="stable")
            axes.append(np.take_along_axis(two * 2 + (size_of < 0), order, 1))
        a, b = axes
        keys += [(table * 2 * d + i) * 2 * d + j for i, j in ((a[:, 0], b[:, 0]), (a[:, 1], b[:, 0]), (a[:, 0], b[:, 1]))]
    return np.stack(keys, axis=1)


def _vectors(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()).astype(np.float64)


def near_pairs(unit: np.ndarray, part: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors of a bucket are near each other; only across parts if there are two."""
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    return near & (part[:, None] != part[None, :]) if part.min() != part.max() else near


def count_links(near: np.ndarray, copies: np.ndarray, keys: np.ndarray, bucket: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of a bucket, counted in copies, and the first member of its component here.

    A pair that also shares a smaller bucket is counted there. Buckets of later tables are larger.
    """
    label, new = None, np.arange(len(near))
    while label is None or (new != label).any():
        label = new
        new = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
    mine = near.copy()
    table = int(np.flatnonzero((keys == bucket).any(axis=0))[0]) // 3
    for t in range(table + 1):
        for one in range(3 * t, 3 * t + 3):
            for other in range(3 * t, 3 * t + 3):
                mine &= (keys[:, one, None] != keys[None, :, other]) | (keys[:, one, None] >= bucket)
    return mine @ copies, label


def link_vectors(vectors: DataFrame, cosine: float, tables: int) -> DataFrame:
    """Return node, links and root for distinct vectors that have links; roots join components.

    ``vectors`` has node, label, embedding (valid, of any one length per label) and copies. Buckets of
    over ``BLOCK`` vectors are cut into parts, and each pair of parts is compared in a task of its own.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                sizes = b.column("size").to_numpy()
                for size in np.unique(sizes):
                    rows = b.filter(pa.array(sizes == size))
                    keys = bucket_keys(_vectors(rows.column("embedding")), tables)
                    again = rows.take(pa.array(np.repeat(np.arange(rows.num_rows), keys.shape[1])))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *again.columns],
                                                     names=["bucket", *b.schema.names])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, sizes in whole_groups(batches, rows=20_000):
            node, copies, part, bucket = (table.column(c).to_numpy() for c in ("node", "copies", "part", "bucket"))
            linked, out = [], []
            for s, n in zip(starts.tolist(), sizes.tolist()):
                x = _vectors(table.column("embedding").slice(s, n))
                near = near_pairs(x / np.linalg.norm(x, axis=1, keepdims=True), part[s:s + n], cosine)
                if near.any():
                    linked.append((s, n, x, near))
            for size in {x.shape[1] for _, _, x, _ in linked}:  # hash the linked vectors of all buckets together
                same = [found for found in linked if found[2].shape[1] == size]
                keys, at = bucket_keys(np.concatenate([x for _, _, x, _ in same]), tables), 0
                for s, n, _, near in same:
                    links, label = count_links(near, copies[s:s + n], keys[at:at + n], bucket[s])
                    at += n
                    has = near.any(axis=1)
                    out.append(np.stack([node[s:s + n][has], links[has], node[s + label[has]]]))
            if out:
                found = np.concatenate(out, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["node", "links", "root"])

    rows = vectors.select("node", "label", "embedding", "copies", F.size("embedding").alias("size"))
    element = rows.schema["embedding"].dataType.simpleString()
    keyed = rows.mapInArrow(hashed, f"bucket long, node long, label long, embedding {element}, copies long, size int")
    group = ["label", "size", "bucket"]
    large = keyed.groupBy(*group).count().where(F.col("count") > BLOCK).select(
        *group, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    blocks = (keyed.join(large, group, "left").withColumn("part", F.pmod(F.hash("node"), parts))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumn("key", F.xxhash64(*group, F.least("part", "other"), F.greatest("part", "other"))))
    return (blocks.select("key", "bucket", "node", "copies", "part", "embedding").repartition("key")
            .sortWithinPartitions("key").mapInArrow(link, "node long, links long, root long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.93, tables: int = 6) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if their labels and lengths are equal and their cosine is at least ``cosine``.
    Null labels, and vectors that are null, empty or zero or hold null or non-finite numbers, have no
    links. Equal vectors are searched once and counted as often as they occur. component_id is the
    smallest vec_id that links reach; kept marks the row that has it.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    sound = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0)
    rows = checkpointed(vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding",
                                       F.coalesce(sound & F.col("vec_id").isNotNull(), F.lit(False)).alias("sound")))
    distinct = checkpointed(rows.where("sound").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    links = checkpointed(link_vectors(distinct, cosine, tables))
    parts = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = checkpointed(distinct.join(counts, "node", "left").join(parts, "node", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    linked = rows.where("sound").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
