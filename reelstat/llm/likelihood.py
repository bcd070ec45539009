"""Likelihood of texts under a subword vocabulary, with every way to split a word into pieces counted.

The vocabulary gives each piece a weight. A word's probability is the sum over all its splits of the product of
their pieces' weights, found by one pass over the word that adds up in log space. Words of training texts count as
pieces of their own, weighted by their use. A text is a series of words and an end, whose chance at each word is
learned as well, and so is a plain word model to compare with.

Each distinct word of the corpus is scored once. The commonest words' scores go to all tasks; other words meet
their scores in a join, where none of them can be frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import byte_groups, read
from reelstat.llm.tokens import default_model, load_vocabulary
from reelstat.session import saved

LONG_WORD = 512  # bytes; longer words are scored one by one
GROUP = 1 << 18  # bytes of words that are scored together
TEXTS = 1 << 22  # bytes of text that are looked at together


def piece_weights(vocabulary: dict) -> dict:
    """Log weights of all pieces, scaled so that the weights of a vocabulary add up to one.

    Byte pieces weigh as little as the rarest other piece. The result has the trie of ``vocabulary`` as well.
    """
    known = vocabulary["leaf"][vocabulary["leaf"] >= 0]
    rarest = vocabulary["scores"][known].min()
    total = np.logaddexp.reduce(np.concatenate([vocabulary["scores"][known], np.full(256, rarest)]))
    return {k: vocabulary[k] for k in ("base", "check", "leaf")} | {"scores": vocabulary["scores"] - total, "byte": float(rarest - total)}


def _pieces(raw: np.ndarray, end_of: np.ndarray, v: dict) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Where pieces start in ``raw``, their length and their log weights, one length after the other."""
    yield np.arange(len(raw)), 1, np.full(len(raw), v["byte"])
    at, state, length = np.arange(len(raw)), np.zeros(len(raw), np.int64), 0
    while len(at):
        there = v["base"][state] + raw[at + length]
        alive = v["check"][there] == state
        at, state = at[alive], there[alive]
        length += 1
        piece = v["leaf"][state]
        yield at[piece >= 0], length, v["scores"][piece[piece >= 0]]
        more = at + length < end_of[at]
        at, state = at[more], state[more]


def _long_word(word: bytes, v: dict) -> float:
    """The log probability of one long word, with only the latest sums in memory."""
    base, check, leaf, scores = v["base"], v["check"], v["leaf"], v["scores"]
    ahead: dict[int, list[float]] = {0: [0.0]}
    for start in range(len(word)):
        terms = ahead.pop(start)
        top = max(terms)
        here = top + math.log(sum(math.exp(t - top) for t in terms))
        ahead.setdefault(start + 1, []).append(here + v["byte"])
        state = 0
        for end in range(start, len(word)):
            there = base[state] + word[end]
            if check[there] != state:
                break
            state = there
            if leaf[state] >= 0:
                ahead.setdefault(end + 1, []).append(here + scores[leaf[state]])
    return float(np.logaddexp.reduce(ahead[len(word)]))


def word_log_probabilities(words: list[bytes], v: dict) -> np.ndarray:
    """Natural log of each word's probability, summed over all its splits into pieces.

    The words are followed together, from one position to the next.
    """
    out = np.zeros(len(words))
    short = [i for i, w in enumerate(words) if 0 < len(w) <= LONG_WORD]
    for i, w in enumerate(words):
        if len(w) > LONG_WORD:
            out[i] = _long_word(w, v)
    if not short:
        return out
    sizes = np.array([len(words[i]) for i in short])
    raw = np.frombuffer(b"".join([words[i] for i in short]), np.uint8).astype(np.int64)
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(short)), sizes)
    found = list(_pieces(raw, ends[word], v))
    start = np.concatenate([f[0] for f in found])
    length = np.concatenate([np.full(len(f[0]), f[1]) for f in found])
    weight = np.concatenate([f[2] for f in found])
    within = np.arange(len(raw)) - (ends - sizes)[word]
    # one row per word holds the sums up to each position; pieces are taken in the order of their ends
    width = int(sizes.max()) + 1
    sums = np.full(len(short) * width, -np.inf)
    sums[::width] = 0.0
    source = word[start] * width + within[start]
    order = np.lexsort((source, within[start] + length))
    source, target, weight = source[order], (source + length)[order], weight[order]
    order = np.argsort(target % width * len(short) + target // width, kind="stable")
    source, target, weight = source[order], target[order], weight[order]
    cuts = np.searchsorted(target % width, np.arange(1, width + 1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            heads = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            sums[target[a:b][heads]] = np.logaddexp.reduceat(sums[source[a:b]] + weight[a:b], heads)
    out[short] = sums[np.arange(len(short)) * width + sizes]
    return out


def split_texts(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The number of words of each text, and all words in ASCII lower case; they end at ASCII white space."""
    found = [(t or b"").lower().split() for t in texts.cast(pa.binary()).to_pylist()]
    words = pa.array([w for f in found for w in f], pa.binary())
    return np.array([len(f) for f in found], np.int64), words.dictionary_encode()


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """Return word, n (uses in all texts) and known (uses in those that may be learned from)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in byte_groups(batches, "text", TEXTS):
            sizes, words = split_texts(b.column("text"))
            taught = np.repeat(b.column("learn").to_numpy(zero_copy_only=False).astype(np.int64), sizes)
            n, used = len(words.dictionary), words.indices.to_numpy()
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(np.bincount(used, minlength=n)), pa.array(
                np.bincount(used, taught, n).astype(np.int64))], names=["word", "n", "known"])

    return (docs.select("text", learn.alias("learn")).mapInArrow(count, "word binary, n long, known long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")))


def commonest(words: DataFrame, most: int) -> DataFrame:
    """The words used most, by ``n``, at most ``most`` of them.

    Words are taken by classes of similar use, eight for each doubling, so no task has to sort them.
    """
    level = F.floor(8 * F.log2("n"))
    cut, total = math.inf, 0
    for row in sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True):  # a few hundred classes
        total += row["count"]
        if total > most:
            break
        cut = row["level"]
    return words.where(level >= cut)


def score_texts(docs: DataFrame, vocabulary: dict, learn: Column, common: int = 1 << 16) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score, piece_score and score for every row of ``docs`` (doc_id, text).

    Tokens are words and one end per text. ``base_score`` is the log10 likelihood under word counts of the rows for
    which ``learn`` holds, with half a count for each word more; ``n_known`` counts tokens that occur there.
    ``piece_score`` is the log10 probability under the pieces of ``vocabulary`` (see ``load_vocabulary``) alone. For
    ``score`` a word may also be one learned piece; the pieces of the vocabulary keep the share of words that the
    training texts use once, which is how often a new word is to be expected. Null texts count as empty and score
    their end alone. Repeated rows count, and are learned from, each time. The ``common`` commonest words are
    sent to all tasks; the rest of the vocabulary, which grows with the corpus, is joined.
    """
    spark = docs.sparkSession
    weights = spark.sparkContext.broadcast(piece_weights(vocabulary))  # as large as the vocabulary
    learn = F.coalesce(learn, F.lit(False))
    counts = count_words(docs, learn)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in byte_groups(batches, "word", GROUP):
            found = word_log_probabilities([b" " + w for w in b.column("word").to_pylist()], weights.value)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found / math.log(10))], names=["word", "n", "known", "score"])

    words = saved(counts.mapInArrow(weigh, "word binary, n long, known long, score double"), "corpus-words")
    ends = docs.where(learn).count()
    total = words.where("known > 0").agg(F.count(F.lit(1)).alias("distinct"), F.sum("known").alias("n"),
                                         F.count_if(F.col("known") == 1).alias("once")).first()
    n_words = total["n"] or 0
    n_train, distinct, new_share = n_words + ends, total["distinct"] + (ends > 0), (total["once"] + 1) / (n_words + 1)
    per_token = math.log10(n_train + 0.5 * (distinct + 1))
    end_chance = (ends + 0.5) / (n_train + 1)
    by_pieces = F.col("score") + math.log10(new_share)
    learned = F.log10(F.col("known") * ((1 - new_share) / max(1, n_words)))  # null for a word that was not learned
    words = words.withColumn("mixed", F.coalesce(learned + F.log1p(F.pow(F.lit(10.0), by_pieces - learned)) / math.log(10), by_pieces))
    top = commonest(words, common).toArrow()
    shared = spark.sparkContext.broadcast((  # at most ``common`` rows
        top.column("word").combine_chunks(), top.column("known").to_numpy(),
        top.column("score").to_numpy(), top.column("mixed").to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, score, mixed = shared.value
        values = np.stack([known > 0, np.log10(known + 0.5), score, mixed])
        for b in byte_groups(batches, "text", TEXTS):
            sizes, split = split_texts(b.column("text"))
            place = pc.index_in(split.dictionary, names).fill_null(-1).to_numpy()[split.indices.to_numpy()]
            doc = np.repeat(np.arange(len(sizes)), sizes)
            met = place >= 0
            sums = [np.bincount(doc[met], v[place[met]], len(sizes)).astype(np.float64) for v in values]
            left = np.concatenate([[0], np.cumsum(np.bincount(doc[~met], minlength=len(sizes)))]).astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(left), split.dictionary.take(split.indices.filter(pa.array(~met))))
            yield pa.RecordBatch.from_arrays([b.column("row"), b.column("doc_id"), pa.array(sizes + 1), *map(pa.array, sums), rest],
                                             names=[c.split()[0] for c in schema.split(", ")])

    schema = "row long, doc_id long, n_tokens long, met double, base double, pieces double, mixed double, rest array<binary>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = saved(rows.mapInArrow(look_up, schema), "scored-texts")
    rare = (texts.select("row", F.explode("rest").alias("word")).join(words, "word").groupBy("row").agg(
        F.count_if(F.col("known") > 0).alias("rare_met"), F.sum(F.log10(F.col("known") + 0.5)).alias("rare_base"),
        F.sum("score").alias("rare_pieces"), F.sum("mixed").alias("rare_mixed")))
    ending = (F.col("n_tokens") - 1) * math.log10(1 - end_chance) + math.log10(end_chance)

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    return texts.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (both("met") + int(ends > 0)).cast("long").alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (both("base") + math.log10(ends + 0.5) - F.col("n_tokens") * per_token).alias("base_score"),
        (both("pieces") + ending).alias("piece_score"), (both("mixed") + ending).alias("score"))


def score_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The likelihood of every document; a fifth of them is held out from learning."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_texts(docs, load_vocabulary(model_file or default_model()), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
