"""Near-duplicate texts by SimHash, found with keys from the binary Golay code.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ in at most four bits,
either one segment is equal in both, or two segments differ in one bit each. The first case needs the
segment as key. In the second, half of one segment is equal, and the other is decoded: every 23-bit
word lies within 3 bits of exactly one Golay codeword, and a word at distance 3 also gets the five
codewords at distance 4. Words up to two bits apart then share a codeword, whose 12-bit number
completes the key. Candidates are compared bit by bit, so keys decide only the amount of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import map_texts, read
from reelstat.llm.components import connected_components, whole_groups
from reelstat.session import checkpointed

GENERATOR = 0b101011100011  # of the (23, 12) Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = [(0, 22), (22, 21), (43, 21)]  # first bit and length


def simhash(text: str | None, words: int = 4) -> int:
    """SimHash of a whole text as an unsigned 64-bit number.

    ASCII letters are lower-cased, words end at ASCII white space, and every run of ``words`` words
    votes with its XXH64 hash (seed 42). A bit is 1 if over half of the hashes have it. A shorter text
    is one run; null and wordless texts have fingerprint zero.
    """
    line = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    runs = max(1, len(gaps) + 2 - words)
    starts = np.concatenate([[0], gaps + 1])[:runs].tolist()
    ends = np.concatenate([gaps, [len(line)]])[-runs:].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in zip(starts, ends)]), np.uint8)
    votes = np.zeros(64, np.int64)
    for at in range(0, runs, 255 * 1024):  # sums of 255 bits fit into a byte
        bits = np.unpackbits(hashes[8 * at:8 * (at + 255 * 1024)].reshape(-1, 8), axis=1)
        full = len(bits) // 255 * 255
        votes += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        votes += bits[full:].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > runs).tobytes(), "big")


def _remainder(word: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (GENERATOR << (bit - 11)), word)
    return word


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder: the error that leads to the nearest codeword, and the ways on to other near ones.

    The second table holds six codewords to add to the nearest one, -1 where there are fewer.
    """
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    error = np.zeros(2048, np.int64)
    error[_remainder(errors)] = errors
    message = np.arange(4096) << 11
    words = message | _remainder(message)
    light = words[np.bitwise_count(words) == 7]
    near = np.full((2048, 6), -1)
    near[:, 0] = 0
    for r in np.flatnonzero(np.bitwise_count(error) == 3):
        near[r, 1:] = light[light & error[r] == error[r]]
    return error, near


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints: the index of the fingerprint and the key, one pair per key."""
    error, near = golay_tables()
    part = [(fingerprints >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in SEGMENTS]
    every = np.arange(len(fingerprints))
    at, keys = [every] * 3, [p | t << 40 for t, p in enumerate(part)]
    table = 3
    for i, j in combinations(range(3), 2):
        left = _remainder(part[j])
        number = np.where(near[left] >= 0, (part[j] ^ error[left])[:, None] ^ near[left], -1) >> 11
        row, column = np.nonzero(number >= 0)
        for half in (part[i] & 0x7FF, part[i] >> 11):
            at.append(row)
            keys.append(half[row] << 12 | number[row, column] | table << 40)
            table += 1
    return np.concatenate(at), np.concatenate(keys)


def link_group(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a group, the index of the first one in its component.

    A few hubs take in the texts near them first, so a large group of near copies is settled in one
    pass. Only what lies outside the largest component is compared with every other fingerprint.
    """
    label, left = np.arange(len(prints)), np.ones(len(prints), bool)

    def join(near: np.ndarray) -> None:
        old = np.unique(label[near])
        if len(old) > 1:
            label[np.isin(label, old)] = old[0]

    for _ in range(64):
        if not left.any():
            break
        near = np.bitwise_count(prints ^ prints[left.argmax()]) <= radius
        join(near)
        left &= ~near
    largest = np.bincount(label).argmax()
    for i in np.flatnonzero(label != largest):
        join(np.bitwise_count(prints ^ prints[i]) <= radius)
    return label


def link_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that join all texts whose fingerprints are within ``radius`` (at most 4) bits.

    ``prints`` has one row per distinct fingerprint, with bits and node. The links of a group are a
    star around its first node, not all its pairs, and have the same components.
    """
    if radius > 4:
        raise ValueError("the keys find fingerprints up to 4 bits apart")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, key = fuzzy_keys(b.column("bits").to_numpy().view(np.uint64))
            rows = b.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(key), *rows.columns], names=["key", "bits", "node"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, sizes in whole_groups(batches):
            bits, node = table.column("bits").to_numpy().view(np.uint64), table.column("node").to_numpy()
            found = []
            few = sizes <= 32
            first, size = starts[few], sizes[few]
            for i in range(31):  # small groups together: each member with the members after it
                for j in range(i + 1, 32):
                    has = size > j
                    if not has.any():
                        break
                    a, b = first[has] + i, first[has] + j
                    near = np.bitwise_count(bits[a] ^ bits[b]) <= radius
                    found.append(np.stack([node[a[near]], node[b[near]]]))
            for s, n in zip(starts[~few], sizes[~few]):
                label = link_group(bits[s:s + n], radius)
                found.append(np.stack([node[s:s + n], node[s + label]])[:, label != np.arange(n)])
            if found:
                pairs = np.unique(np.concatenate(found, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    keyed = prints.select("bits", "node").mapInArrow(keys, "key long, bits long, node long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def simhash_components(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Return doc_id, fingerprint and component_id for every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``radius`` bits; component_id is the
    smallest doc_id that links reach. Equal fingerprints are searched once, however many there are.
    Rows with a null doc_id get the component of their fingerprint.
    """
    prints = checkpointed(map_texts(docs, ["doc_id"], {"bits": "bigint"}, lambda texts: [
        np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64)]))
    nodes = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    parts = connected_components(link_fingerprints(nodes.where("node is not null"), radius))
    found = checkpointed(nodes.join(parts, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id")))
    return prints.join(found, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` (doc_id, text, ...) for each group of near-duplicates: the first by doc_id, nulls last.

    Groups are made of fingerprints, so rows without an id, and different texts that share one, are told
    apart. Among rows with the same id a hash of the whole row decides.
    """
    keyed = docs.withColumn("row version", F.xxhash64(*docs.columns))
    prints = checkpointed(map_texts(keyed, ["doc_id", "row version"], {"bits": "bigint"}, lambda texts: [
        np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64)]))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("first_id"),
                           F.col("row version").alias("first_version"))).alias("first")
    nodes = checkpointed(prints.groupBy("bits").agg(first))
    parts = connected_components(link_fingerprints(nodes.select("bits", F.col("bits").alias("node")), radius))
    firsts = (nodes.join(parts, nodes["bits"] == parts["node"], "left")
              .groupBy(F.coalesce("component", "bits").alias("group")).agg(F.min("first").alias("first")).select("first.*"))
    return (keyed.join(firsts, keyed["doc_id"].eqNullSafe(firsts["first_id"]) & (keyed["row version"] == firsts["first_version"]), "left_semi")
            .dropDuplicates(["doc_id", "row version"]).select(*docs.columns))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: runs of 4 words, at most 4 differing bits."""
    return simhash_components(read(spark, data_dir, "documents", "doc_id", "text"))
