"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter per language would need a look-up per language. Here the filters are bit-sliced: each
place of one table holds a mask with a bit for every language, and the masks at an n-gram's places,
joined by "and", name all languages that contain it. Counts of set bits per language, less the false
positives that a filter of that filling gives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.common import bounded_sample, held_out, map_texts, read

N = 4  # letters of an n-gram; a space stands for whatever separates words
PLACES = 3
SLICE = 1 << 20  # characters of a text that are looked at together
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _letters[0]


def ngram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a whole text in lower case, slice by slice; nothing without letters."""
    text = (text or "").lower()
    for start in range(0, len(text), SLICE):
        codes = np.frombuffer(text[start:start + SLICE + N].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _is_letter()[codes]
        if not letter.any():
            continue
        kept = letter | np.concatenate([[True], letter[:-1]])  # one space for each run of other characters
        codes = np.concatenate([[0], np.where(letter, codes, 0)[kept], [0]]).astype(np.uint64)
        codes = np.append(codes, np.zeros(max(0, N - len(codes)), np.uint64))  # a single letter fills an n-gram, too
        h = np.zeros(max(0, len(codes) - N + 1), np.uint64)
        for i in range(N):
            h = (h ^ codes[i:i + len(h)]) * MIX
            h ^= h >> np.uint64(29)
        if len(h):
            yield h


def places(h: np.ndarray, size: int) -> list[np.ndarray]:
    """The places of hashed n-grams in a table of ``size`` masks, a power of two."""
    return [((h >> np.uint64(20 * i)) & np.uint64(size - 1)).astype(np.int64) for i in range(PLACES)]


def fit_languages(labelled: DataFrame, sample_rows: int = 8000, ngrams: int = 4000, size: int = 1 << 18) -> dict:
    """Fill the filters with the ``ngrams`` n-grams of each language that most of its texts hold.

    ``labelled`` has doc_id, text and lang; rows without a lang are left out. About ``sample_rows``
    rows are used, chosen by a hash of doc_id. The n-grams are counted and ranked by Spark; only the
    chosen ones reach the driver, so their number depends on the languages, not on the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, spoken = b.column("text").to_pylist(), np.array(b.column("lang").to_pylist(), object)
            for lang in sorted(set(spoken)):
                seen = [np.unique(np.concatenate(found)) for i in np.flatnonzero(spoken == lang)
                        if (found := list(ngram_hashes(texts[i])))]
                if seen:
                    h, n = np.unique(np.concatenate(seen), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(h), "h": h.view(np.int64), "n": n})

    rows = bounded_sample(labelled.where("lang is not null").select("doc_id", "text", "lang"), sample_rows)
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "h")
    top = (rows.mapInArrow(count, "lang string, h long, n long").groupBy("lang", "h").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ngrams).toPandas())
    langs = sorted(top["lang"].unique())
    masks = np.zeros((max(1, -(-len(langs) // 64)), size), np.uint64)
    filled = np.zeros(len(langs))
    for i, lang in enumerate(langs):
        h = top.loc[top["lang"] == lang, "h"].to_numpy(np.int64).view(np.uint64)
        for p in places(h, size):
            masks[i // 64][p] |= np.uint64(1 << (i % 64))
        filled[i] = ((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()
    return {"langs": langs, "masks": masks, "false_positives": filled ** PLACES}


def identify(text: str | None, model: dict) -> tuple[str, float]:
    """The language of a text, and by how much it leads: 1 if no n-gram speaks for another one.

    ``und`` with score 0 for null, for texts without a letter, and if no language was learned.
    """
    langs, masks = model["langs"], model["masks"]
    hits, n = np.zeros(len(langs)), 0
    for h in ngram_hashes(text):
        at = places(h, masks.shape[1])
        n += len(h)
        for w in range(len(masks)):
            found = masks[w][at[0]]
            for p in at[1:]:
                found = found & masks[w][p]
            for i in range(64 * w, min(64 * w + 64, len(langs))):
                hits[i] += np.count_nonzero(found & np.uint64(1 << (i % 64)))
    if not n or not langs:
        return "und", 0.0
    share = np.clip((hits / n - model["false_positives"]) / (1 - model["false_positives"]), 1e-6, 1)
    best = int(share.argmax())
    return langs[best], float(share[best] ** 4 / (share ** 4).sum())


def identify_languages(docs: DataFrame, model: dict) -> DataFrame:
    """Return doc_id, lang_pred and score for every row of ``docs``, from its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the table's size is a parameter: 2 MB for 64 languages

    def predict(texts: list[str | None]) -> list[list]:
        found = [identify(t, shared.value) for t in texts]
        return [[f[0] for f in found], [f[1] for f in found]]

    return map_texts(docs, ["doc_id"], {"lang_pred": "string", "score": "double"}, predict)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
