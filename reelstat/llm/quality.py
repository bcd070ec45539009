"""Quality classifier: a linear hinge-loss model over n-gram indicators scaled by class log-count ratios.

The n-grams are three symbols long. Letters, digits and white space count as one symbol each and
every ASCII punctuation mark as its own, so the model sees how a text is written, not what it is
about, and works alike in every language that separates words with spaces. An n-gram gives up to
four indicators: that it occurs at all, and that it makes up at least 1/256, 1/64 and 1/16 of the text.
One more n-gram counts words that repeat the word before them.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import bounded_sample, held_out, map_texts, read

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LETTER, UPPER, DIGIT, SPACE, NEWLINE = range(5)
SYMBOLS = 5 + len(PUNCTUATION)
GRAMS = SYMBOLS ** 3
SHARES = np.array([0, 1 / 256, 1 / 64, 1 / 16])
FEATURES = (GRAMS + 1) * len(SHARES)
SLICE = 1 << 20  # bytes of a text that are looked at together


def _symbols() -> np.ndarray:
    table = np.full(256, LETTER, np.int64)
    table[ord("A"):ord("Z") + 1] = UPPER
    table[ord("0"):ord("9") + 1] = DIGIT
    table[:33] = SPACE
    table[ord("\n")] = NEWLINE
    for i, mark in enumerate(PUNCTUATION):
        table[ord(mark)] = 5 + i
    return table


SYMBOL_OF = _symbols()


def indicators(text: str | None) -> np.ndarray:
    """The indicators of a whole text, as sorted feature numbers; none for null and empty texts."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.zeros(GRAMS + 1)
    for start in range(0, len(raw), SLICE):  # neighbouring slices share two bytes, so no n-gram is lost
        s = SYMBOL_OF[np.frombuffer(raw[start:start + SLICE + 2], np.uint8)]
        if len(s) > 2:
            counts[:GRAMS] += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=GRAMS)
    words = raw.split()
    total = max(1.0, counts.sum())
    counts[GRAMS] = sum(map(eq, words, words[1:])) * total / max(1, len(words))
    grams = np.flatnonzero(counts)
    level = counts[grams, None] / total >= SHARES
    return (grams[:, None] * len(SHARES) + np.arange(len(SHARES)))[level].astype(np.int32)


def fit_dual(rows: list[np.ndarray], y: np.ndarray, cost: float = 1.0, rounds: int = 30, seed: int = 5
             ) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, by dual coordinate descent.

    ``rows`` hold indicator numbers, ``y`` is -1 or 1. Indicators are scaled by the log of the ratio
    of their smoothed shares in both classes; the scale is folded into the returned weights. Both
    classes weigh the same in total.
    """
    counts = {c: np.bincount(np.concatenate([r for r, v in zip(rows, y) if v == c]), minlength=FEATURES) + 1.0
              for c in (-1, 1)}
    ratio = np.log(counts[1] / (y == 1).sum() / (counts[-1] / (y == -1).sum()))
    w, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(y))
    limit = np.where(y == 1, cost * len(y) / 2 / (y == 1).sum(), cost * len(y) / 2 / (y == -1).sum())
    scaled = [ratio[r] for r in rows]
    norm = np.array([s @ s + 1.0 for s in scaled])
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        largest = 0.0
        for i in random.permutation(len(y)):
            slope = y[i] * (w[rows[i]] @ scaled[i] + bias) - 1.0
            new = min(max(alpha[i] - slope / norm[i], 0.0), limit[i])
            if step := (new - alpha[i]) * y[i]:
                w[rows[i]] += step * scaled[i]
                bias += step
                alpha[i] = new
                largest = max(largest, abs(step) * norm[i])
        if largest < 1e-3:
            break
    return w * ratio, bias


def calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (positive) and shift of the logistic curve that turns margins into probabilities."""
    a, b = 1.0, 0.0
    target = np.where(y == 1, ((y == 1).sum() + 1) / ((y == 1).sum() + 2), 1 / ((y == -1).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        v = p * (1 - p) + 1e-9
        g = np.array([((p - target) * margin).sum() + 1e-3 * (a - 1), (p - target).sum()])
        h = np.array([[(v * margin * margin).sum() + 1e-3, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-3]])
        step = np.linalg.solve(h, g)
        a, b = max(0.05, a - step[0]), b - step[1]
        if abs(step).max() < 1e-6:
            break
    return a, b


def fit_quality(labelled: DataFrame, sample_rows: int = 8000) -> dict:
    """Fit the model on text and quality (0 or 1) of about ``sample_rows`` rows of ``labelled``.

    The sample is chosen by a hash of doc_id; smaller tables are used whole. Each fifth row of it is
    kept back from the weights and turns margins into probabilities. Rows with a null label are left
    out. Without both classes in the labels the score is the share of the class there is, or 0.5.
    """
    rows = labelled.where("quality in (0, 1)").select("doc_id", "text", "quality")

    got = map_texts(bounded_sample(rows, sample_rows), ["doc_id", "quality"], {"x": "array<int>"},
                    lambda texts: [[indicators(t) for t in texts]]).toPandas()
    got = got.sort_values(["doc_id", "quality"], kind="stable")
    x, y = [np.asarray(r, np.int32) for r in got["x"]], np.where(got["quality"] == 1, 1, -1)
    kept = np.arange(len(y)) % 5 == 4
    if min((y[~kept] == 1).sum(), (y[~kept] == -1).sum(), kept.sum()) == 0:
        share = float((y == 1).mean()) if len(y) else 0.5
        return {"weights": np.zeros(FEATURES, np.float32), "bias": 0.0, "a": 0.0, "b": float(np.log((share + 1e-3) / (1 - share + 1e-3)))}
    w, bias = fit_dual([r for r, k in zip(x, kept) if not k], y[~kept])
    a, b = calibrate(np.array([w[r].sum() + bias for r, k in zip(x, kept) if k]), y[kept])
    return {"weights": w.astype(np.float32), "bias": bias, "a": a, "b": b}


def score_quality(docs: DataFrame, model: dict, columns: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is of good quality, to ``columns`` (doc_id) of ``docs``.

    Reads the column text in whole. Null and empty texts get the score of a text without n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per possible indicator, under 1 MB

    def score(texts: list[str | None]) -> list[np.ndarray]:
        m = shared.value
        z = np.array([m["weights"][indicators(t)].sum() + m["bias"] for t in texts], np.float64)
        return [1 / (1 + np.exp(-np.clip(m["a"] * z + m["b"], -30, 30)))]

    return map_texts(docs, columns or ["doc_id"], {"score": "double"}, score)


def quality_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and quality of the labelled documents from which models may learn."""
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return docs.where(~held_out()).join(labels, "doc_id").select("doc_id", "text", "quality")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those that are not held out."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    model = fit_quality(quality_labels(docs, read(spark, data_dir, "labels", "doc_id", "quality")))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
