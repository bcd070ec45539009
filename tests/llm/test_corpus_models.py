"""Token alignment, the manifest and text likelihood against plain calculations. All texts are made up."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import common, languages, likelihood, line_dedup, manifest, source_mix, token_alignment, tokens
from tests.llm.test_operators import ODD, docs, words

TEXTS = ["The cat's  hat, 12,345 naïve 😀 words\n\n and  more ", " x", "a ▁ b", "<s> </s> <|endoftext|>", "tab\there and　there",
         "x" * 5000, *(words(40, i) for i in range(20)), words(40, 3)]


def vocabulary_files():
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found


def test_aligned_tokens_equal_a_walk_over_both_splits(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = vocabulary_files()
    first, second = Tokenizer.from_buffer(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    spelled = token_alignment.printable_bytes()
    rows = [*ODD, *((100 + i, t) for i, t in enumerate(TEXTS))]
    numbers, links = [], []
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(spelled[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        met, groups = [], []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a_of = [i for i, t in enumerate(a_bytes) for _ in t]
            b_of = [i for i, t in enumerate(b_bytes) for _ in t]
            met = sorted(set(zip(a_of, b_of)))
            start = 0
            for at in range(1, len(a_of) + 1):
                if at == len(a_of) or a_of[at] != a_of[at - 1] and b_of[at] != b_of[at - 1]:
                    groups.append("|".join(",".join(str(ids[i]) for i in sorted(set(of[start:at]))) for ids, of in ((a, a_of), (b, b_of))))
                    start = at
        else:
            a = b = []
        links.append([(a[i], b[j]) for i, j in met])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if met else ""
        numbers.append((doc_id, len(a), len(b), len(groups), len(met), digest))
    counts = Counter(pair for found in links for pair in found)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = [(*n[:5], sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), n[5]) for n, found in zip(numbers, links)]
    rated, pairs = token_alignment.align_tokenizers(docs(spark, rows).repartition(5), *files)
    assert sorted(map(tuple, rated.collect()), key=str) == sorted(want, key=str)
    assert {(r["first_id"], r["second_id"]): (r["n_links"], r["is_best"]) for r in pairs.collect()} == {
        p: (n, n == best[p[1]]) for p, n in counts.items()}
    assert token_alignment.align_tokenizers(docs(spark).limit(0), *files)[0].count() == 0


def test_pair_counts_are_the_same_after_several_rounds_of_merging(spark):
    r = np.random.default_rng(5)
    found = [np.sort(r.integers(0, 1 << 24, 300)) for _ in range(40)]
    runs = spark.createDataFrame([(i, 0, token_alignment.pack(*token_alignment.tally(f, np.ones(300, np.int64)))) for i, f in enumerate(found)],
                                 "row long, part int, pairs binary")
    pairs, counts, _ = token_alignment.unpack(token_alignment.count_pairs(runs, 7).first()["totals"], 3)
    assert dict(zip(pairs.tolist(), counts.tolist())) == Counter(np.concatenate(found).tolist())


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("height", [1, 10])
def test_manifest_proofs_and_versions(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rows = [(i, t, lang) for lang, n in ((None, 1), ("de", 2), ("en", 13), ("é", 9)) for i, t in list(enumerate(map(str, range(20))))[:n]]
    rows += [(None, None, "en"), (3, "3", "en"), (3, "other", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("tree", F.lit("clash"))
    got = manifest.build_manifest(table, ["doc_id", "text"], "lang", "doc_id", {"text": F.lit("forged")}, F.col("doc_id") % 3 == 0).collect()

    def leaf(*values):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def levels(nodes):
        found = [nodes]
        while len(found[-1]) > 1:
            found.append([digest(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
        return found

    languages_ = sorted({lang for *_, lang in rows}, key=lambda v: (v is not None, v or ""))
    leaves = {lang: sorted([(i is not None, i or 0, leaf(i, t), i) for i, t, v in rows if v == lang], key=lambda x: x[:3]) for lang in languages_}
    trees = {lang: levels([x[2] for x in found]) for lang, found in leaves.items()}
    top = levels([trees[lang][-1][0] for lang in languages_])
    want = []
    for number, lang in enumerate(languages_):
        for at, (_, _, node, doc_id) in enumerate(leaves[lang]):
            version, proof = leaf(doc_id, "forged") if doc_id is not None and doc_id % 3 == 0 else node, []
            for tree, place in ((trees[lang], at), (top, number)):
                for nodes in tree[:-1]:
                    pair = nodes[place & ~1:(place & ~1) + 2]
                    proof += [n for i, n in enumerate(pair) if i != place % 2]
                    pair[place % 2] = version
                    version, place = digest(*pair), place // 2
            want.append((doc_id, node, trees[lang][-1][0], top[-1][0], proof, version))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert manifest.build_manifest(table.limit(0), ["doc_id"], "lang", "doc_id").count() == 0


def test_word_probabilities_count_every_split():
    weights = likelihood.piece_weights(tokens.load_vocabulary(tokens.default_model()))
    v = tokens.load_vocabulary(tokens.default_model())
    spelled = [v["text"][e - n:e].tobytes() for e, n in zip(v["ends"], np.diff(v["ends"], prepend=0))]
    plain = {spelled[i]: weights["scores"][i] for i in set(v["leaf"].tolist()) - {-1}}
    single = set(v["bytes"].tolist())
    assert not single & (set(v["leaf"].tolist()) - {-1})

    def by_splits(word):
        if not word:
            return 1.0
        byte = math.exp(weights["byte"]) * by_splits(word[1:])
        return byte + sum(math.exp(plain[word[:n]]) * by_splits(word[n:]) for n in range(1, len(word) + 1) if word[:n] in plain)

    some = [b" kalomi", b" the", b" \xff\x00", " ïß中".encode(), b" a", b" " + b"ab" * 400]
    got = likelihood.word_log_probabilities(some, weights)
    for word, found in zip(some[:-1], got):
        assert found == pytest.approx(math.log(by_splits(word)), rel=1e-9)
    assert got[-1] == pytest.approx(likelihood._long_word(some[-1], weights))
    assert likelihood._long_word(some[0], weights) == pytest.approx(got[0])
    assert sum(map(math.exp, plain.values())) + 256 * math.exp(weights["byte"]) == pytest.approx(1.0)


@pytest.mark.parametrize("common_words", [0, 30, 1000])
def test_text_scores_equal_counts_by_hand(spark, common_words):
    rows = [*ODD, *((100 + i, t) for i, t in enumerate(TEXTS))]
    v = tokens.load_vocabulary(tokens.default_model())
    got = likelihood.score_texts(docs(spark, rows).repartition(3), v, F.col("doc_id") % 3 > 0, common_words).collect()

    def split(text):
        return (text or "").encode().lower().split()

    taught = [split(t) for i, t in rows if i is not None and i % 3 > 0]
    counts, ends = Counter(w for t in taught for w in t), len(taught)
    n = sum(counts.values()) + ends
    weights = likelihood.piece_weights(v)
    chance = {w: math.exp(likelihood._long_word(b" " + w, weights)) for w in {w for _, t in rows for w in split(t)} if len(w) < 100}
    new = (sum(c == 1 for c in counts.values()) + 1) / (n - ends + 1)
    end = (ends + 0.5) / (n + 1)
    want = []
    for i, text in rows:
        found = split(text)
        base = sum(math.log10((c + 0.5) / (n + 0.5 * (len(counts) + 2))) for c in [*(counts[w] for w in found), ends])
        row = (i, len(found) + 1, sum(counts[w] > 0 for w in found) + 1, n, pytest.approx(base))
        if all(w in chance for w in found):
            score = sum(math.log10((1 - end) * ((1 - new) * counts[w] / (n - ends) + new * chance[w])) for w in found) + math.log10(end)
            row += (pytest.approx(score),)
        want.append(row)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for g, w in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
        assert (*g[:5], *g[6:])[:len(w)] == w
    assert likelihood.score_texts(docs(spark).limit(0), v, F.lit(True)).count() == 0


def test_one_long_word_splits_like_short_ones():
    v = tokens.load_vocabulary(tokens.default_model())
    some = [b" " + words(1, i).encode() * 3 + "é中\n".encode() for i in range(50)]
    ids, counts = tokens.split_words(some, v)
    assert np.concatenate([tokens.split_long_word(w, v) for w in some]).tolist() == ids.tolist()
    long = "kalomi" * 80_000  # more than one group of words holds
    ids, counts = tokens.encode(["a", long, "b c"], v)
    assert tokens.decode(ids, counts, v) == ["a", long, "b c"]


def test_sample_of_a_huge_table_is_not_empty(spark):
    class Huge:  # stands for a table with ten billion times as many rows
        def __init__(self, rows):
            self.rows = rows

        def count(self):
            return self.rows.count() * 10**10

        def where(self, condition):
            return self.rows.where(condition)

    table = spark.range(200_000).withColumnRenamed("id", "doc_id")
    assert 50 < common.bounded_sample(Huge(table), 10**12).count() < 200


def test_one_letter_has_a_language(spark):
    rows = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("a", "x"), ("中", "y"), ("a bc", "x"), ("中 文", "y")] * 9)],
                                 "doc_id long, text string, lang string")
    model = languages.fit_languages(rows)
    asked = docs(spark, [(1, "a"), (2, "中"), (3, "1 2"), (4, None), (5, "A.")])
    assert {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(asked, model).collect()} == {
        1: "x", 2: "y", 3: "und", 4: "und", 5: "x"}


def test_patience_blocks_and_runs_find_all_common_passages():
    r = np.random.default_rng(8)
    for _ in range(300):
        a, b = ([bytes([c]) * 16 for c in r.integers(0, r.integers(2, 30), n)] for n in r.integers(1, 25, 2))
        for start, end in line_dedup.patience_blocks(a, b):
            assert any(a[i:i + end - start] == b[start:end] for i in range(len(a)))
        count = lambda lines: np.array([1 + line[0] % 3 for line in lines])
        got = line_dedup.aligned_lines((b"".join(a), count(a)), (b"".join(b), count(b)), 6)
        want = np.zeros(len(b), bool)
        for i in range(len(b)):
            for j in range(i + 1, len(b) + 1):
                if count(b[i:j]).sum() >= 6 and any(a[k:k + j - i] == b[i:j] for k in range(len(a))):
                    want[i:j] = True
        assert got.tolist() == want.tolist()


def test_long_repetitive_texts_and_clashing_columns(spark):
    text = "\n".join(["the same short line of made-up text"] * 80_000)
    table = spark.createDataFrame([(1, text, "a", -1), (2, text, "a", -1)], "doc_id long, text string, source string, lines_deleted int")
    got = line_dedup.delete_repeated_lines(table).select("doc_id", "lines_deleted", F.length("text").alias("n")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, len(text)), (2, 80_000, 0)]
    few = spark.createDataFrame([(i, words(9, i), "a", i) for i in range(30)], "doc_id long, text string, source string, times int")
    assert source_mix.take_documents(few).columns == few.columns
