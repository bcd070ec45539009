"""Align two tokenizers' splits of the same texts, and count which of their tokens meet.

Two tokens are linked where their bytes overlap. How often a pair of ids is linked in the whole corpus says
how well the one stands for the other, and each text is then rated by the pairs that it uses.

Counting is an external merge. Every group of texts leaves pair-document records, split by the last digits
of the second tokenizer's id and sorted by pair, as runs compressed with zstd. A heap merges the tallies of
up to ``FAN_IN`` runs at a time, in rounds, so no task ever holds all records of a common token. The merged
pairs come in order of the second id, which makes each id's highest count known at once. The counts
then go back to the runs, and the runs' records carry them to their documents.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import byte_groups, ranges, read
from reelstat.session import saved

MARK = "▁"  # how pieces write a space
DIGITS = 5  # low bits of a second id that choose its partition
ID_BITS, DOC_BITS = 20, 24  # a pair of ids and the number of a text in its group fill 64 bits
FAN_IN = 64  # runs that one task merges
GROUP = 1 << 22  # bytes of text whose records are sorted together

# how byte-level vocabularies cut texts before merging bytes
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GAP = re.compile(r"(?<=\S) (?=\S)")  # both tokenizers always cut before such a space
UNEVEN = r"^$|^ | $|[\s\pZ\x0B\x1C-\x1F\x85] | [\s\pZ\x0B\x1C-\x1F\x85]"  # texts with other spaces, or empty
WORDS_KEPT = 400_000  # words whose tokens a task remembers


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Bytes 33 to 126, 161 to 172 and 174 to 255 stand for themselves; the others follow from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load_tokenizers(byte_json: bytes, piece_model: bytes) -> list[tuple]:
    """For each tokenizer a function from a text to its ids, the bytes of every id, and their number.

    Byte-level merges run by rank, which is the id, so the faster tiktoken gives the ids of the vocabulary file.
    """
    from sentencepiece import SentencePieceProcessor
    from tiktoken import Encoding

    spelled = printable_bytes()
    vocabulary = json.loads(byte_json)
    special = {t["content"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(spelled[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
    first = Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    second = SentencePieceProcessor(model_proto=piece_model)
    first_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        first_bytes[i] = token
    second_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                    else second.id_to_piece(i).replace(MARK, " ").encode() for i in range(second.get_piece_size())]
    return [(encode, each, np.array([len(t) for t in each])) for encode, each in (
        (lambda text: first.encode_ordinary(" " + text), first_bytes), (second.encode, second_bytes))]


def split_words(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.ListArray]:
    """The stretches of each ``text`` that tokens never leave, without the single space before each.

    The batch comes back with its rows in the order of the lists.
    """
    texts = batch.column("text").fill_null("")
    uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
    order = pa.array(np.argsort(uneven, kind="stable"))
    texts, even = texts.take(order), len(texts) - int(uneven.sum())
    rest = [GAP.split(t) if t else [] for t in texts.slice(even).to_pylist()]
    return batch.take(order), pa.concat_arrays([pc.split_pattern(texts.slice(0, even), " "), pa.array(rest, pa.list_(pa.string()))])


def _joined(words: list[str], most: int = 8192) -> list[str]:
    """The words joined to longer texts where this can't change their tokens."""
    alone = [i for i, w in enumerate(words) if not w or w != w.strip()]
    cuts = sorted({0, len(words), *range(0, len(words), most), *alone, *(i + 1 for i in alone)})
    return [" ".join(words[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]


def tokens_of(words: list[str], encode, spelled: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words on end, where each token ends in their bytes, and whether each word's tokens spell it.

    Words that are not spelled out have no tokens here.
    """
    ids = list(chain.from_iterable(map(encode, _joined(words))))
    good = np.ones(len(words), bool)
    if b"".join(map(spelled.__getitem__, ids)) != "".join([" " + w for w in words]).encode():
        each = [encode(w) for w in words]
        good = np.array([b"".join(map(spelled.__getitem__, e)) == f" {w}".encode() for e, w in zip(each, words)])
        ids = [i for e, ok in zip(each, good) if ok for i in e]
    found = np.array(ids, np.int64)
    return found, np.cumsum(sizes[found]), good


@cache
def _written(ids: int) -> list[str]:
    """Every id below ``ids`` as text with each of the three signs that can follow it."""
    return [f"{i}{sign}" for i in range(ids) for sign in ",|;"]


def align_words(words: list[str], tokenizers: list[tuple]) -> dict:
    """What both tokenizers make of each word: token, group and link numbers, linked pairs and the groups as text.

    Every stretch between two neighbouring token ends, of either side, is the overlap of one pair of tokens.
    """
    sides = [tokens_of(words, *t) for t in tokenizers]
    good = sides[0][2] & sides[1][2]
    if not good.all():
        sides = [tokens_of([w for w, ok in zip(words, good) if ok], *t) for t in tokenizers]
    (a, a_ends, _), (b, b_ends, _) = sides
    ends = np.cumsum([len(w.encode()) + 1 if ok else 0 for w, ok in zip(words, good)], dtype=np.int64)
    both = np.sort(np.concatenate([a_ends, b_ends]))
    again = np.diff(both, prepend=0) == 0
    links, groups = both[~again], both[again]
    pairs = b[np.searchsorted(b_ends, links)] << ID_BITS | a[np.searchsorted(a_ends, links)]
    # tokens in the order in which they are written, each with the sign that follows it
    place = np.concatenate([2 * np.searchsorted(groups, a_ends), 2 * np.searchsorted(groups, b_ends) + 1])
    order = np.argsort(place, kind="stable")
    place = place[order]
    sign = np.where(np.diff(place, append=-1) == 0, 0, 1 + place % 2)
    names = _written(max(len(t[1]) for t in tokenizers))
    written = list(map(names.__getitem__, (3 * np.concatenate([a, b])[order] + sign).tolist()))
    n_a, n_b, n_groups, n_links = (np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (a_ends, b_ends, groups, links))
    cuts = [0, *np.cumsum(n_a + n_b).tolist()]
    return {"numbers": np.stack([n_a, n_b, n_groups, n_links, ~good]), "pairs": pairs,
            "written": ["".join(written[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]}


class AlignedWords:
    """The words that a task has aligned so far; it forgets them all when they grow too many."""

    def __init__(self, tokenizers: list[tuple]):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.numbers, self.pairs, self.written = np.zeros((5, 0), np.int64), np.zeros(0, np.int64), []

    def places(self, words: list[str]) -> np.ndarray:
        """Where each of these distinct words stands in the tables."""
        if len(self.known) + len(words) > WORDS_KEPT:
            self.forget()
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            got = align_words(new, self.tokenizers)
            self.numbers = np.concatenate([self.numbers, got["numbers"]], axis=1)
            self.pairs = np.concatenate([self.pairs, got["pairs"]])
            self.written += got["written"]
        return np.array(list(map(self.known.__getitem__, words)), np.int64)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as zstd: a sorted one first, as steps; bytes of the same rank lie together."""
    steps = [np.diff(columns[0], prepend=0), *columns[1:]]
    planes = b"".join(c.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in steps)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpack(packed: bytes, columns: int = 2) -> list[np.ndarray]:
    """The inverse of ``pack``."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(columns, 8, -1)
    got = [np.ascontiguousarray(p.T).view(np.int64).ravel() for p in planes]
    return [np.cumsum(got[0]), *got[1:]]


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``keys`` and the sum of their counts."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts[:0]


DOC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
RUN_SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "part int, run binary, pairs binary")


def pair_runs(docs: DataFrame, byte_json: bytes, piece_model: bytes) -> DataFrame:
    """One row per document with its numbers, and rows that hold the runs of pair-document records.

    A run's ``row`` is that of the first document of its group; the records count documents from there.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_json, piece_model))  # as large as the vocabularies

    def records(lists: pa.ListArray, words: AlignedWords) -> tuple[list, np.ndarray, np.ndarray]:
        coded = lists.flatten().dictionary_encode()
        used = words.places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        sums = np.concatenate([np.zeros((5, 1), np.int64), np.cumsum(words.numbers[:, used], axis=1)], axis=1)
        numbers = np.diff(sums[:, edges], axis=1)
        spelled = numbers[4] == 0
        numbers = np.where(spelled, numbers, 0)
        text, cuts = list(map(words.written.__getitem__, used.tolist())), edges.tolist()
        digests = [sha256("".join(text[i:j])[:-1].encode()).hexdigest() if n else "" for i, j, n in zip(cuts[:-1], cuts[1:], numbers[0])]
        doc = np.repeat(np.arange(len(lists)), np.diff(edges))
        used, doc = used[spelled[doc]], doc[spelled[doc]]
        n_links = words.numbers[3][used]
        keys = words.pairs[ranges(n_links, np.cumsum(words.numbers[3])[used])] << DOC_BITS | np.repeat(doc, n_links)
        keys.sort()
        return [*numbers[:4], digests], *tally(keys, np.ones(len(keys), np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        words = AlignedWords(load_tokenizers(*shared.value))
        for group in byte_groups(batches, "text", GROUP):
            b, lists = split_words(group)
            columns, keys, counts = records(lists, words)
            n = b.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), b.column("doc_id"), *map(pa.array, columns[:4]), pa.array(columns[4], pa.string()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], names=names)
            parts = keys >> (DOC_BITS + ID_BITS) & ((1 << DIGITS) - 1)
            for part in np.unique(parts).tolist():
                k, c = keys[parts == part], counts[parts == part]
                yield pa.RecordBatch.from_pydict(
                    {"row": [row], "doc_id": pa.nulls(1, pa.int64()), **{c: pa.nulls(1, pa.int64()) for c in DOC_COLUMNS},
                     "groups_sha256": pa.nulls(1, pa.string()), "part": pa.array([part], pa.int32()), "run": [pack(k, c)],
                     "pairs": [pack(*tally(k >> DOC_BITS, c))]})
            row += n

    names = [c.split()[0] for c in RUN_SCHEMA.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RUN_SCHEMA)


def merge_tallies(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of several sorted tallies, in order, with their total counts."""
    runs = (zip(*(c.tolist() for c in unpack(p))) for p in packed)
    merged = np.fromiter(heapq.merge(*runs), np.dtype((np.int64, 2)))
    return tally(merged[:, 0], merged[:, 1])


def count_pairs(runs: DataFrame, groups: int) -> DataFrame:
    """Corpus-wide counts of all pairs: one row per ``part``, packed with a mark for each second id's best pairs.

    ``runs`` has row, part and pairs. Its rows are merged in rounds, ``groups`` for each part at first.
    """
    def merge(last: bool):
        def each(table: pa.Table) -> pa.Table:
            pairs, counts = merge_tallies(table.column("pairs").to_pylist())
            columns = [pairs, counts]
            if last:
                starts = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
                best = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs)))
                columns.append(counts == best)
            return pa.table({"part": table.column("part")[:1], "row": table.column("row")[:1], "pairs": [pack(*columns)]})
        return each

    while True:
        keyed = runs.select("part", "row", "pairs", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
        runs = keyed.groupBy("part", "group").applyInArrow(merge(groups == 1), "part int, row long, pairs binary")
        if groups == 1:
            return runs.select("part", F.col("pairs").alias("totals"))
        groups = -(-groups // FAN_IN)


def rate_documents(runs: DataFrame, totals: DataFrame, groups: int) -> DataFrame:
    """Return row, n_best and count_sum: the corpus-wide counts brought back to the documents of all runs."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, run, total in zip(*(b.column(c).to_pylist() for c in ("row", "run", "totals"))):
                keys, n = unpack(run)
                pairs, counts, best = unpack(total, 3)
                at = np.searchsorted(pairs, keys >> DOC_BITS)
                doc = keys & ((1 << DOC_BITS) - 1)
                order = np.argsort(doc, kind="stable")
                docs, count_sum = tally(doc[order], (n * counts[at])[order])
                _, n_best = tally(doc[order], (n * best[at])[order])
                yield pa.RecordBatch.from_arrays([pa.array(docs + first), pa.array(n_best), pa.array(count_sum)],
                                                 names=["row", "n_best", "count_sum"])

    # a large table of totals is copied once for each group of runs, so a part's runs spread over tasks
    copies = totals.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    keyed = runs.select("row", "run", "part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group"))
    return (keyed.join(copies, ["part", "group"]).select("row", "run", "totals")
            .mapInArrow(rate, "row long, n_best long, count_sum long")
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def align_tokenizers(docs: DataFrame, byte_json: bytes, piece_model: bytes) -> tuple[DataFrame, DataFrame]:
    """Rate every row of ``docs`` (doc_id, text) by how its tokens pair up; also return the counted pairs.

    ``byte_json`` is a byte-level vocabulary of the tokenizers library, ``piece_model`` a SentencePiece model that
    puts a space before texts; the first side gets that space as well. The first table has doc_id, n_a, n_b,
    n_groups, n_links, n_best, count_sum and groups_sha256. The second has first_id, second_id, n_links and is_best.
    Null and empty texts, and those that tokens don't spell exactly, have no tokens: zeros and ''. Repeated rows
    count each. Other columns of ``docs`` are ignored.
    """
    table = saved(pair_runs(docs, byte_json, piece_model), "token-pairs")
    runs = table.where("part is not null")
    groups = max(1, -(-runs.select("row").distinct().count() // FAN_IN))
    totals = saved(count_pairs(runs, groups), "token-pair-counts")
    rated = table.where("part is null").join(rate_documents(runs, totals, groups), "row", "left")
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")}

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for total in b.column("totals").to_pylist():
                pairs, counts, best = unpack(total, 3)
                yield pa.RecordBatch.from_arrays([pa.array(pairs & ((1 << ID_BITS) - 1)), pa.array(pairs >> ID_BITS), pa.array(counts),
                                                  pa.array(best.astype(bool))], names=["first_id", "second_id", "n_links", "is_best"])

    return (rated.withColumns(zero).select("doc_id", *DOC_COLUMNS, "n_best", "count_sum", "groups_sha256"),
            totals.select("totals").mapInArrow(spell, "first_id long, second_id long, n_links long, is_best boolean"))


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece tokenizer's splits of every document pair up."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    return align_tokenizers(read(spark, data_dir, "documents", "doc_id", "text"), *files)[0]
