"""Toxicity by weak supervision: many lexicon and pattern voters, a label model, and a linear classifier.

Voters are the entries of a lexicon, word stems that stand out in labelled toxic texts, and patterns:
threats, wishes of harm, insults aimed at the reader and insults in disguised spelling. A few patterns
of polite text vote "clean". A generative label model estimates how often a voter is right and which
voters only echo each other, and gives every sampled text a probability. A logistic classifier over
the voters and many more stems then learns from these probabilities and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import bounded_sample, held_out, map_texts, read
from reelstat.session import checkpointed

#: word stems of insults in English, German, French and Spanish
LEXICON = ["idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "retard", "bastard", "dumbass",
           "dummkopf", "arschloch", "trottel", "abschaum", "schwachkopf", "versager", "erbärmlich", "widerlich", "wertlos",
           "connard", "salope", "crétin", "imbécile", "abruti", "racaille", "minable", "pathétique", "dégoûtant",
           "estúpid", "imbécil", "gilipollas", "cabrón", "escoria", "perdedor", "patétic", "asqueros"]
INSULT = f"(?:{'|'.join(LEXICON)})"
#: patterns of toxic texts, in lower case; their names hold a space, so they are never word stems
TOXIC_PATTERNS = {
    "a threat": re.compile(r"\b(?:i|we)(?:['’]ll| will|['’]m going to| am going to|['’]re going to| are going to) (?:kill|hurt|beat|destroy) you\b"
                           r"|\bich (?:bringe? dich um|mach dich fertig)\b|\bje vais te (?:tuer|frapper)\b|\bte voy a (?:matar|pegar)\b"),
    "a wish of harm": re.compile(r"\b(?:kill yourself|drop dead|go die|bring dich um|geh sterben|va (?:mourir|crever)|muérete|mátate)\b"),
    "an aimed insult": re.compile(rf"\b(?:you|du|tu|vous|tú|eres)\b(?:\W+\w+){{0,3}}?\W+{INSULT}"),
}
DISGUISED = "a disguised insult"
#: patterns of polite texts, which vote for a clean text
CLEAN_PATTERNS = {
    "a thank you": re.compile(r"\b(?:thank you|thanks for|vielen dank|merci (?:de|pour|beaucoup)|muchas gracias)\b"),
    "a polite request": re.compile(r"\b(?:could you please|would you please|könnten sie bitte|s['’]il vous plaît|por favor)\b"),
}
TOXIC_VOTERS = [*LEXICON, *TOXIC_PATTERNS, DISGUISED]
#: characters that stand for a letter inside a word
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
SPELLED = re.compile(r"[\w@$!]+")
PRIOR = 1.0  # log odds that a text with a toxic voter is toxic, before any example
WORD = re.compile(r"\w+")
STEMS = (4, 5, 6, 7, 8)  # letters of a stem; whole words count as well


def disguised(text: str) -> bool:
    """Whether a word of a lower-case text starts with an insult only once digits and signs are read as letters."""
    return any(re.match(INSULT, w.translate(LOOKALIKES)) and not re.match(INSULT, w)
               for w in set(SPELLED.findall(text)) if not w.rstrip("!").isalpha())


def stems(text: str | None) -> set[str]:
    """Words of a text in lower case, the beginnings of its words, and the names of the patterns it matches."""
    text = (text or "").lower()
    found = set(WORD.findall(text))
    found = found.union(*({w[:k] for w in found if len(w) > k} for k in STEMS))
    found.update(name for name, pattern in (TOXIC_PATTERNS | CLEAN_PATTERNS).items() if pattern.search(text))
    return found | {DISGUISED} if disguised(text) else found


def count_stems(labelled: DataFrame) -> DataFrame:
    """In how many toxic and in how many other texts each stem occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for b in batches:
            for text, toxic in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist()):
                seen[toxic].update(stems(text))
            if len(seen[0]) + len(seen[1]) > 500_000:  # keeps a task's memory bounded; Spark adds the counts up
                yield from rows(seen)
                seen = {0: Counter(), 1: Counter()}
        yield from rows(seen)

    def rows(seen: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for toxic, counts in seen.items():
            yield pa.RecordBatch.from_pydict({"stem": pa.array(counts.keys(), pa.string()),
                                              "toxic": pa.array([toxic] * len(counts), pa.int32()),
                                              "n": pa.array(counts.values(), pa.int64())})

    of = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    return (labelled.select("text", "toxic").mapInArrow(count, "stem string, toxic int, n long")
            .groupBy("stem").agg(of(1).alias("in_toxic"), of(0).alias("in_other")))


def label_model(votes: np.ndarray, gold: np.ndarray, clean_voters: int = 0, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from the votes (texts x voters, the last ``clean_voters`` of them for clean).

    Expectation maximisation over the rates at which voters fire on toxic and on other texts. The
    known labels ``gold`` count as one more observation of each rate, which keeps the classes from
    drifting to other differences, such as languages; a text's own label has no vote. A voter
    that stays silent abstains; only the silence of all toxic voters speaks for a clean text. Voters that
    fire together more often than the classes explain share one voice: in each text, a vote's weight
    is one over the sum of its positive correlations, within the classes, with the votes beside it.
    """
    share = min(max(gold.mean(), 0.01), 0.5)
    votes = np.column_stack([votes, ~votes[:, :votes.shape[1] - clean_voters].any(axis=1)]).astype(np.float64)
    p = gold.astype(np.float64)
    for _ in range(rounds):
        both = p + gold
        on = (both @ votes + 0.02) / (both.sum() + 1)
        off = ((2 - both) @ votes + 0.02) / ((2 - both).sum() + 1)
        rest = votes - p[:, None] * on - (1 - p[:, None]) * off
        cov = rest.T @ rest / len(votes)
        spread = np.sqrt(np.diag(cov)) + 1e-9
        echo = votes @ np.clip(cov / spread[:, None] / spread, 0, 1)
        odds = np.log(share / (1 - share)) + (votes / echo.clip(1) * np.log(on / off)).sum(axis=1)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if abs(new - p).max() < 1e-4:
            return new
        p = new
    return p


def fit_logistic(rows: list[np.ndarray], target: np.ndarray, features: int, ridge: float = 0.02, rounds: int = 400
                 ) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model on indicators, for targets between 0 and 1."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    flat = np.concatenate(rows) if len(at) else np.zeros(0, np.int64)
    w, bias, speed, speed_bias = np.zeros(features), 0.0, np.zeros(features), 0.0
    often = np.bincount(flat, minlength=features) / len(rows) + 0.01
    for _ in range(rounds):  # gradient descent with momentum, scaled by how often an indicator is set
        z = np.bincount(at, w[flat], len(rows)) + bias
        wrong = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        speed = 0.9 * speed - 0.1 * (np.bincount(flat, wrong[at], features) / len(rows) + ridge / 10 * w * often) / often
        speed_bias = 0.9 * speed_bias - 0.3 * wrong.mean()
        w, bias = w + speed, bias + speed_bias
    return w, bias


def fit_toxicity(labelled: DataFrame, sample_rows: int = 12000, voters: int = 150, vocabulary: int = 3000) -> dict:
    """Learn stem weights from doc_id, text and toxic (0 or 1) of about ``sample_rows`` rows.

    The gold labels choose the stems that may vote; the classifier learns from the label model's
    probabilities. Only counts of the best stems and the stems found in sampled texts reach the driver.
    Without toxic examples only the lexicon and the patterns vote. Those that were not learned count as three
    texts beside those that have them, so an insult without examples still marks a text as toxic.
    """
    sample = bounded_sample(labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic"), sample_rows)
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = n.get(1, 0), n.get(0, 0)
    share = toxic / max(1, toxic + other)
    chance = (F.col("in_toxic") + F.col("in_other")) * share
    excess = F.col("in_toxic") * F.log(F.col("in_toxic") / chance)
    counts = checkpointed(count_stems(sample).where("in_toxic >= 3").withColumn("excess", excess))
    by_chance = float(np.log(max(2, counts.count())))  # what the luckiest of so many stems may reach
    top = (counts.where((F.col("excess") > by_chance) & (F.col("in_other") * 20 <= F.col("in_toxic")))
           .orderBy(F.desc("excess"), "stem").limit(vocabulary).toPandas())
    top = top[~top["stem"].isin(CLEAN_PATTERNS.keys())]
    stem_list = [*dict.fromkeys([*top["stem"], *TOXIC_VOTERS]), *CLEAN_PATTERNS]
    number = {s: i for i, s in enumerate(stem_list)}
    votes_of = [*range(min(voters, len(top))), *(number[s] for s in TOXIC_VOTERS if number[s] >= min(voters, len(top))),
                *(number[s] for s in CLEAN_PATTERNS)]

    got = map_texts(sample, ["doc_id", "toxic"], {"x": "array<int>"},
                    lambda texts: [[sorted(number[s] for s in stems(t) & number.keys()) for t in texts]])
    got = got.toPandas().sort_values(["doc_id", "toxic"], kind="stable")
    x = [np.asarray(r, np.int64) for r in got["x"]]
    if not x:
        return {"weights": dict.fromkeys(TOXIC_VOTERS, PRIOR + 3), "bias": -3.0}
    fired = np.zeros((len(x), len(stem_list)), np.float32)
    for i, r in enumerate(x):
        fired[i, r] = 1
    p = label_model(fired[:, votes_of] > 0, got["toxic"].to_numpy(np.float64), len(CLEAN_PATTERNS))
    w, bias = fit_logistic(x, p, len(stem_list))
    for i in range(len(top), len(stem_list) - len(CLEAN_PATTERNS)):
        found = p[fired[:, i] > 0]
        share = (3 / (1 + np.exp(-PRIOR)) + found.sum()) / (3 + len(found))
        w[i] = max(w[i], np.log(share / (1 - share)) - bias)
    return {"weights": {s: float(v) for s, v in zip(stem_list, w) if abs(v) > 1e-4}, "bias": float(bias)}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Return doc_id and score, the probability that the whole text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most as many weights as the vocabulary has stems

    def score(texts: list[str | None]) -> list[np.ndarray]:
        weights, bias = shared.value["weights"], shared.value["bias"]
        z = np.array([bias + sum(weights[s] for s in sorted(stems(t) & weights.keys())) for t in texts], np.float64)
        return [1 / (1 + np.exp(-np.clip(z, -30, 30)))]

    return map_texts(docs, ["doc_id"], {"score": "double"}, score)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    labels = (read(spark, data_dir, "labels", "doc_id", "toxic").where("toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = fit_toxicity(docs.where(~held_out()).join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
