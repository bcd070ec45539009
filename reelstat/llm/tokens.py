"""SentencePiece encoding and decoding: the best-scored split of whole texts into known pieces.

A double-array trie holds the pieces as bytes. The text's distinct words are looked up in it all at
once, one trie step for every open position, and a Viterbi search over positions picks the split with
the highest sum of log scores. Bytes that no piece covers become byte pieces, so every text can be
written and read back exactly. No piece continues past a space, so words are independent.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import byte_groups, ranges, read

MARK = "▁"  # how vocabularies write a space
GROUP = 1 << 18  # bytes of distinct words that are split together; a longer word is split by itself
TEXTS = 1 << 22  # bytes of text that are encoded together


def build_trie(pieces: list[tuple[bytes, int]]) -> dict[str, np.ndarray]:
    """A double array for (bytes, id) pairs: from state s, byte c leads to base[s] + c if check there is s."""
    children: list[dict[int, int]] = [{}]
    value = [-1]
    for piece, number in pieces:
        node = 0
        for c in piece:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                value.append(-1)
            node = children[node][c]
        value[node] = number
    size = 300 * 256 + 4 * len(children)
    base, check, leaf = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    single = several = 1  # where to look next; nodes with one child fill the gaps that others leave
    place, queue = {0: 0}, [0]
    for node in queue:
        s, labels = place[node], sorted(children[node])
        leaf[s] = value[node]
        if len(labels) == 1:
            while check[single] >= 0 or single <= labels[0]:
                single += 1
            at = single - labels[0]
        elif labels:
            while any(check[several + c] >= 0 for c in labels):
                several += 1
            at = several
        for c in labels:
            base[s] = at
            check[at + c] = s
            place[children[node][c]] = at + c
            queue.append(children[node][c])
        if several + 512 > len(check) or single + 512 > len(check):
            base, check, leaf = base + [0] * size, check + [-1] * size, leaf + [-1] * size
    spare = [0] * 256  # a step from any state stays inside the arrays
    return {"base": np.array(base + spare, np.int32), "check": np.array(check + [-1] * 256, np.int32),
            "leaf": np.array(leaf + [-1] * 256, np.int32)}


def load_vocabulary(model_file: str) -> dict:
    """Pieces and log scores of a SentencePiece model file, with the trie over its ordinary pieces.

    Unigram models bring their log probabilities. Merge-based models only rank their pieces; a rank r
    then scores -log(r + 2), as if pieces were used in proportion to one over their rank.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model_file)
    numbers = range(sp.get_piece_size())
    given = np.array([sp.get_score(i) for i in numbers], np.float64)
    plain = [i for i in numbers if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    ranked = bool(plain) and all(given[i].is_integer() for i in plain)
    scores = -np.log(2.0 - np.minimum(given, 0)) if ranked else given
    text = [b"" if sp.is_control(i) or sp.is_unknown(i) else
            bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else
            sp.id_to_piece(i).replace(MARK, " ").encode() for i in numbers]
    if any(b" " in text[i].lstrip(b" ") for i in plain):
        raise ValueError("a piece continues past a space")
    single = {text[i][0]: i for i in numbers if sp.is_byte(i)}
    if len(single) < 256:
        raise ValueError("the model has no byte pieces")
    return build_trie([(text[i], i) for i in plain]) | {
        "scores": scores, "bytes": np.array([single[c] for c in range(256)], np.int32),
        "unknown": scores[plain].min() - 10.0, "text": np.frombuffer(b"".join(text), np.uint8),
        "ends": np.cumsum([len(t) for t in text])}


def split_words(words: list[bytes], v: dict) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words on end, and how many belong to each word.

    Of equally good splits the one whose last piece is longest wins.
    """
    length = np.array([len(w) for w in words], np.int64)
    raw = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    end_of = np.repeat(np.cumsum(length), length)
    within = np.arange(len(raw)) - (end_of - np.repeat(length, length))
    starts, ends, ids = [np.arange(len(raw))], [np.arange(len(raw)) + 1], [v["bytes"][raw].astype(np.int64)]
    score = [np.full(len(raw), v["unknown"])]
    at, state, depth = np.arange(len(raw)), np.zeros(len(raw), np.int64), 0
    while len(at):  # all positions follow the trie together, each until its path or its word ends
        there = v["base"][state] + raw[at + depth]
        alive = v["check"][there] == state
        at, state = at[alive], there[alive]
        depth += 1
        piece = v["leaf"][state]
        known = piece >= 0
        starts.append(at[known])
        ends.append(at[known] + depth)
        ids.append(piece[known].astype(np.int64))
        score.append(v["scores"][piece[known]])
        more = at + depth < end_of[at]
        at, state = at[more], state[more]
    starts, ends, ids, score = (np.concatenate(x) for x in (starts, ends, ids, score))
    order = np.argsort(within[starts], kind="stable")
    starts, ends, ids, score = starts[order], ends[order], ids[order], score[order]
    # positions count from the start of each word; one more place per word holds its end
    shift = np.repeat(np.arange(len(words)), length)
    first, last = starts + shift[starts], ends + shift[starts]
    best = np.full(len(raw) + len(words), -np.inf)
    heads = np.cumsum(length) - length + np.arange(len(words))
    best[heads] = 0.0
    total = np.empty(len(starts))
    cuts = np.searchsorted(within[starts], np.arange(length.max(initial=0) + 1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        total[a:b] = best[first[a:b]] + score[a:b]
        np.maximum.at(best, last[a:b], total[a:b])
    won = np.flatnonzero(total == best[last])
    won = won[np.argsort(first[won] - last[won], kind="stable")[::-1]]
    came = np.full(len(best), -1, np.int64)
    came[last[won]] = won  # the longest piece is written last
    where = heads + length
    found, step = [], 0
    word = np.arange(len(words))[length > 0]
    where = where[length > 0]
    while len(word):  # back from the ends, one piece of every open word at a time
        edge = came[where]
        found.append((word, np.full(len(word), step), ids[edge]))
        where = first[edge]
        going = where > heads[word]
        word, where, step = word[going], where[going], step + 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    word, step, piece = (np.concatenate(x) for x in zip(*found))
    return piece[np.lexsort((-step, word))], np.bincount(word, minlength=len(words))


def split_long_word(word: bytes, v: dict) -> np.ndarray:
    """Piece ids of one word, as ``split_words`` finds them, with a few bytes of memory for each of its own."""
    base, check, leaf = (memoryview(v[k]) for k in ("base", "check", "leaf"))
    scores, unknown, single = v["scores"].tolist(), v["unknown"], v["bytes"].tolist()
    length, piece = np.zeros(len(word) + 1, np.int32), np.zeros(len(word) + 1, np.int32)
    open_ends = {0: (0.0, 0, 0)}  # for the next places: the best score, and the last piece's length and id
    for start in range(len(word) + 1):
        total, length[start], piece[start] = open_ends.pop(start)
        state = 0
        for end in range(start, len(word)):
            if end == start:
                open_ends[end + 1] = max(open_ends.get(end + 1, (-np.inf, 0, 0)), (total + unknown, 1, single[word[start]]))
            there = base[state] + word[end]
            if check[there] != state:
                break
            state = there
            if leaf[state] >= 0:
                found = (total + scores[leaf[state]], end + 1 - start, leaf[state])
                open_ends[end + 1] = max(open_ends.get(end + 1, found), found)
    ids, at = [], len(word)
    while at:
        ids.append(piece[at])
        at -= length[at]
    return np.array(ids[::-1], np.int64)


WORDS = re.compile(rb" *[^ ]+| +")


def encode(texts: list[str], v: dict) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts on end, and the number of pieces of each. A text starts with a space piece."""
    known: dict[bytes, int] = {}
    used, sizes = [], []
    for t in texts:
        found = WORDS.findall(b" " + t.encode("utf-8", "surrogatepass")) if t else []
        used += [known.setdefault(w, len(known)) for w in found]
        sizes.append(len(found))
    words, parts, start, size = list(known), [], 0, 0
    for i, w in enumerate([*words, b""]):
        size += len(w)
        if size > GROUP or i == len(words):
            if start < i:
                parts.append(split_words(words[start:i], v))
            start, size = i, len(w)
        if len(w) > GROUP:
            ids = split_long_word(w, v)
            parts.append((ids, np.array([len(ids)])))
            start, size = i + 1, 0
    if not parts:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    pieces, lengths = (np.concatenate(x) for x in zip(*parts))
    used = np.array(used, np.int64)
    taken = pieces[ranges(lengths[used], np.cumsum(lengths)[used])].astype(np.int32)
    before = np.concatenate([[0], np.cumsum(lengths[used])])
    return taken, np.diff(before[np.concatenate([[0], np.cumsum(sizes)])])


def decode(ids: np.ndarray, counts: np.ndarray, v: dict) -> list[str]:
    """Texts of piece ids; the inverse of ``encode``."""
    sizes = np.diff(v["ends"], prepend=0)[ids]
    raw = v["text"][ranges(sizes, v["ends"][ids])].tobytes()
    cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return [raw[a + 1:b].decode("utf-8", "surrogatepass") for a, b in zip(cuts[:-1], cuts[1:])]


@cache
def _vocabulary(model_file: str) -> dict:
    return load_vocabulary(model_file)


def encode_texts(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``pieces``, the piece ids of the whole text, to the columns ``keep`` (doc_id) of ``docs``.

    Null texts have null pieces, empty texts none. The driver reads ``model_file`` once.
    """
    keep = keep or ["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast(_vocabulary(model_file))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in byte_groups(batches, "whole text", TEXTS):
            texts = b.column("whole text").to_pylist()
            ids, counts = encode([t or "" for t in texts], shared.value)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], _piece_lists(texts, ids, counts)], names=[*keep, "pieces"])

    rows = docs.select(*keep, F.col("text").alias("whole text"))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return rows.mapInArrow(run, ", ".join([*types, "pieces array<int>"]))


def _few_pieces(b: pa.RecordBatch, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch cut where ``most`` more pieces are reached."""
    ends = np.asarray(b.column("all pieces").offsets)
    start = 0
    while start < b.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield b.slice(start, end - start)
        start = end


def decode_texts(encoded: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for, to the columns ``keep`` (doc_id) of ``encoded``."""
    keep = keep or ["doc_id"]
    shared = encoded.sparkSession.sparkContext.broadcast(_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in batches for part in _few_pieces(whole)):
            lists = b.column("all pieces")
            counts = np.diff(np.asarray(lists.offsets))
            texts = decode(np.asarray(lists.flatten()), np.where(np.asarray(lists.is_valid()), counts, 0), shared.value)
            new = pa.array([t if ok else None for t, ok in zip(texts, lists.is_valid().to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], new], names=[*keep, "decoded"])

    rows = encoded.select(*keep, F.col("pieces").alias("all pieces"))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*keep).schema]
    return rows.mapInArrow(run, ", ".join([*types, "decoded string"]))


def _piece_lists(texts: list[str | None], ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()), mask=pa.array([t is None for t in texts]))


def encode_and_check(docs: DataFrame, model_file: str) -> DataFrame:
    """Return doc_id, pieces, n_pieces and exact: whether decoding the pieces gives the text again.

    Texts are encoded and decoded in one go. Null texts have null pieces and count as exact; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in byte_groups(batches, "text", TEXTS):
            texts = b.column("text").to_pylist()
            ids, counts = encode([t or "" for t in texts], shared.value)
            exact = [(t or "") == back for t, back in zip(texts, decode(ids, counts, shared.value))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), _piece_lists(texts, ids, counts), pa.array(exact)],
                                             names=["doc_id", "pieces", "exact"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, pieces array<int>, exact boolean")
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "exact")


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, decoded again and compared with its text."""
    return encode_and_check(read(spark, data_dir, "documents", "doc_id", "text"), model_file or default_model())
