"""The corpus operators on small tables that the tests build. All texts, URLs and labels are made up."""

import math
import random

import numpy as np
import pytest

from reelstat.llm import (components, embedding_dedup, fingerprints, languages, line_dedup, quality, simhash_dedup,
                          source_mix, tokens, toxicity, url_filters)

random.seed(7)
SYLLABLES = "ka lo mi ren tas vu pel dor shi gan".split()


def words(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(n))


ODD = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, words(30, 1)), (4, words(30, 1)), (5, words(30, 1)),
       (6, words(3, 2)), (7, "x" * 50_000), (8, words(20_000, 3))]


def docs(spark, rows=ODD):
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, host string")


def test_url_rules_nest_and_the_longest_wins(spark):
    urls = [("http://a.example.net/en/1", "example.net/en/", "allow"), ("https://X.NET/fr?q", "net/", "block"),
            ("http://subnet/x", None, "allow"), ("http://examp-le.net/", "net/", "block"), ("http://net", None, "allow"),
            ("http://b.org/fr/#t", "org/fr/", "allow"), ("http://b.org/de/", None, "allow"), (None, None, "allow"),
            ("no scheme/net/", None, "allow"), ("http://example.com/de/?http://x.net/", "example.com/de/", "block")]
    table = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    rules = spark.createDataFrame(url_filters.PAGE_RULES, "action string, host string, path string")
    got = url_filters.filter_urls(table, rules).collect()
    assert len(got) == 2 * len(urls)
    assert {(r["page_id"], r["rule"], r["verdict"]) for r in got} == {(i, u[1], u[2]) for i, u in enumerate(urls)}
    assert url_filters.filter_urls(table, rules.limit(0)).where("verdict = 'block'").count() == 0


def test_apportionment_equals_seat_by_seat_quotients(spark):
    r = random.Random(3)
    rows = [(g, p, float(r.choice([0, 1, 7, 90, 1000, r.random() * 50])), seats)
            for g, seats in enumerate([0, 1, 5, 40, 333]) for p in range(12)]
    table = spark.createDataFrame(rows, "g long, p long, votes double, seats long")
    got = {(x["g"], x["p"]): x["quota"] for x in source_mix.apportion(table, ["g"], ["p"], "votes", "seats").collect()}
    for g, seats in enumerate([0, 1, 5, 40, 333]):
        votes = {p: v for gg, p, v, _ in rows if gg == g}
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            won[min(votes, key=lambda p: (-votes[p] / (2 * won[p] + 1), p))] += 1
        assert {p: got.get((g, p), 0) for p in votes} == won


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, words(5 + i % 90, i), s) for i, s in enumerate(["a"] * 400 + ["b"] * 20 + [None] * 30 + ["c"] * 60)]
    table = spark.createDataFrame([*rows, (9999, None, "d"), (None, "one two", "a")], "doc_id long, text string, source string")
    got = source_mix.mix_sources(table).collect()
    assert len(got) == len(rows) + 2
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, source_mix.mix_sources(table.repartition(7)).collect()), key=str)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    for target in {r["target"] for r in got}:
        taken = sum(r["taken"] for r in got if r["target"] == target)
        assert abs(taken - target) <= max(40, 0.05 * target)
    assert source_mix.mix_sources(table.limit(0)).count() == 0


def test_whole_documents_reach_the_targets(spark):
    rows = [(i, words(20 + i % 60, i), "abc"[i % 3]) for i in range(240)]
    rows += [(None, words(40, 1000 + i), "d") for i in range(30)] + [(5000, words(40, 2000 + i), None) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {r["source"]: r["target"] for r in source_mix.mix_sources(table).join(table.dropna(subset=["doc_id"]), "doc_id").collect()}
    got = [tuple(r) for r in source_mix.take_documents(table).collect()]
    assert sorted(got, key=str) == sorted(map(tuple, source_mix.take_documents(table.repartition(7)).collect()), key=str)
    assert set(got) <= set(rows) and max(got.count(r) for r in set(got)) <= 3
    for source, want in target.items():
        assert abs(sum(len(t.split()) for _, t, s in got if s == source) - want) <= 40
    assert source_mix.take_documents(table.limit(0)).count() == 0


def test_whole_documents_of_many_shards(spark):
    rows = [(i, words(20 + i % 60, i), "ab"[i % 2]) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {r["source"]: r["target"] for r in source_mix.mix_sources(table).join(table, "doc_id").collect()}
    got = source_mix.take_documents(table, shard_words=1000).collect()  # about five shards for each source
    for source, target in want.items():
        assert abs(sum(len(r["text"].split()) for r in got if r["source"] == source) - target) <= 5 * 40


def test_fingerprints_and_search(spark):
    got = fingerprints.fingerprint_edits(docs(spark)).collect()
    assert len(got) == len(ODD)
    assert len({r["fingerprint"] for r in got if r["doc_id"] in (4, 5)}) == 1
    assert {r["fingerprint"] for r in got if r["n_chars"] == 0} == {"0" * 16}
    r = np.random.default_rng(1)
    base = [int(x) for x in r.integers(-2**62, 2**62, 300)]
    near = [b ^ sum(1 << int(k) for k in r.choice(60, i % 6, replace=False)) for i, b in enumerate(base)]
    found = fingerprints.within_radius(spark.createDataFrame([(b,) for b in near], "fingerprint long"),
                                       spark.createDataFrame(list(enumerate(base)), "query_id long, fingerprint long"))
    want = {n: min(i for i, b in enumerate(base) if (n ^ b).bit_count() <= 3) for n in near
            if any((n ^ b).bit_count() <= 3 for b in base)}
    assert {x["fingerprint"]: x["query_id"] for x in found.collect()} == want


def test_fingerprints_of_long_words_repeated_thousands_of_times(spark):
    # invented texts: every term of one votes for the same bits, so the sums grow as far as they can
    rows = [(2 * i + n, word * (5000 if n else 1)) for i, word in enumerate(["extraordinarily-long-word ", "incomprehensibilities-too "]) for n in (0, 1)]
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_edits(docs(spark, rows)).collect()}
    assert got[0] == got[1] != got[2] == got[3]


def test_search_returns_every_near_query(spark):
    base = 0x0123456789ABCDEF
    prints, asked = [base ^ (1 << k) for k in range(0, 60, 7)], [base, base, base ^ 3, base ^ (7 << 40), base ^ (255 << 20)]
    found = fingerprints.within_radius(spark.createDataFrame([(p,) for p in prints * 2], "fingerprint long"),
                                       spark.createDataFrame(list(enumerate(asked)), "query_id long, fingerprint long")).collect()
    want = {(p, a, asked.index(a), asked.count(a)) for p in prints for a in asked if (p ^ a).bit_count() <= 3}
    assert len(found) == len(want) and set(map(tuple, found)) == want
    same = fingerprints.fingerprint_edits(docs(spark, [(i, words(50, 1)) for i in (50, 51, 100, 150)])).collect()
    assert {(r["near_query"], r["near_queries"]) for r in same} == {(50, 3)}


def test_next_document_wraps_around(spark):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(100)], "doc_id long, text string")
    got = fingerprints.with_next_document(rows, 16).where("not guest").collect()
    assert {(int(r["text"]), int(r["next_text"])) for r in got} == {(i, (i + 1) % 100) for i in range(100)}


def test_simhash_components_equal_brute_force(spark):
    texts = [words(60, i) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, texts[i % 5] + " " + words(1, i)) for i in range(40)]
    got = {r["doc_id"]: r for r in simhash_dedup.simhash_components(docs(spark, rows)).collect()}
    prints = {i: simhash_dedup.simhash(t) for i, t in rows}
    part = {i: i for i in prints}
    while True:
        new = {i: min(part[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == part:
            break
        part = new
    assert {i: r["component_id"] for i, r in got.items()} == part
    assert all(int(r["fingerprint"], 16) == prints[i] for i, r in got.items())
    assert simhash_dedup.simhash_components(docs(spark)).count() == len(ODD)
    assert simhash_dedup.simhash_components(docs(spark).limit(0)).count() == 0


def test_golay_keys_meet_within_four_bits():
    r = np.random.default_rng(2)
    a = r.integers(0, 2**63, 2000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in r.choice(64, i % 5, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [{(i, k) for i, k in zip(*map(np.ndarray.tolist, simhash_dedup.fuzzy_keys(x)))} for x in (a, b)]
    assert {i for i, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 71), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {71: 70}


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (words(60, 800 + i) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (3, a), (9, c), (None, d)]
    got = sorted((r["doc_id"] or 0, r["text"]) for r in simhash_dedup.first_of_each_group(docs(spark, rows)).collect())
    assert got == sorted([(3, a), (0, b), (7, c), (7, d)])
    assert simhash_dedup.first_of_each_group(docs(spark).limit(0)).count() == 0


def test_embeddings_equal_brute_force(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(20, 16))
    x = np.concatenate([base, base[:5].repeat(8, 0) + r.normal(size=(40, 16)) * 0.1, base[:2]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 20 else 0) for i, v in enumerate(x)]
    bad = [(90, None, 0), (91, [0.0] * 16, 0), (92, [math.nan] * 16, 0), (93, rows[0][1], None), (94, [None] * 16, 0), (95, [], 0)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int")
    got = {q["vec_id"]: q for q in embedding_dedup.near_vectors(table).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.array([q[2] for q in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    assert sum(got[i]["n_links"] for i in range(len(x))) >= 0.95 * near.sum()
    assert all(got[i]["n_links"] <= near[i].sum() for i in range(len(x)))
    assert all(got[q[0]]["n_links"] == 0 and got[q[0]]["kept"] for q in bad)


def test_passages_go_whatever_else_holds_their_lines(spark):
    a, b, short = ([words(n, k * 100 + i) for i in range(m)] for k, n, m in ((3, 15, 4), (4, 15, 4), (5, 6, 8)))
    long, own = words(40, 600), [words(20, 700 + i) for i in range(9)]
    rows = [(i, f"{own[0]} {i}\n{line}") for i, line in enumerate(short[::2])]  # earlier holders of single lines
    rows += [(10, "\n".join([*a, own[1], *b, own[2], long, *short])),
             (11, "\n".join([*b, own[3], *a])), (12, "\n".join([long, own[4], long, short[1], own[5]])),
             (13, "\n".join([own[6], *short, own[7]])), (14, "\n".join([short[1], short[0], short[3], short[2], own[8]]))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(docs(spark, rows)).collect()}
    assert got == dict(rows) | {11: own[3], 12: "\n".join([own[4], short[1], own[5]]), 13: f"{own[6]}\n{own[7]}"}


def test_repeated_passages_go_from_the_later_document(spark):
    passage, clean = "\n".join(words(15, i) for i in range(4)), words(40, 99)
    rows = [(1, f"{words(30, 50)}\n{passage}"), (2, f"{clean}\n\n{passage}\nshort line"), (3, f"{clean} more\nshort line"), (4, passage)]
    got = {r["doc_id"]: r for r in line_dedup.delete_repeated_lines(docs(spark, rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1]
    assert got[2]["text"] == f"{clean}\n\nshort line" and got[2]["lines_deleted"] == 4
    assert got[4]["text"] == "" and got[4]["host"] == "extra"
    assert line_dedup.delete_repeated_lines(docs(spark)).count() == len(ODD)


def test_deleted_lines_equal_brute_force(spark):
    r = random.Random(5)
    pool = [words(n, n) for n in (1, 2, 3, 5, 8, 12, 26)]
    rows = [(i, [r.choice(pool) for _ in range(r.randint(1, 14))]) for i in range(60)]
    want = {}
    for i, lines in rows:
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = lines[a:b]
                if len(" ".join(run).split()) >= 25 and any(other[k:k + b - a] == run for j, other in rows[:i] for k in range(len(other))):
                    gone.update(range(a, b))
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    got = line_dedup.delete_repeated_lines(docs(spark, [(i, "\n".join(lines)) for i, lines in rows])).collect()
    assert {x["doc_id"]: (x["text"], x["lines_deleted"]) for x in got} == want


def test_pieces_are_the_best_split_and_read_back(spark):
    v = tokens._vocabulary(tokens.default_model())
    texts = ["", " ", "a  b\nc ▁ d", "naïve 😀 \x00", "x" * 3000, words(300, 5)]
    ids, counts = tokens.encode(texts, v)
    assert tokens.decode(ids, counts, v) == texts
    text = [v["text"][e - n:e].tobytes() for e, n in zip(v["ends"], np.diff(v["ends"], prepend=0))]
    score = {t: s for i, (t, s) in enumerate(zip(text, v["scores"])) if i not in set(v["bytes"].tolist()) and t}
    for word in (b" kalomi", b" the", b"  x", " ïß".encode()):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[a] + max(score.get(word[a:end], -np.inf), v["unknown"] if end - a == 1 else -np.inf) for a in range(end)))
        pieces, _ = tokens.split_words([word], v)
        fallback = set(v["bytes"].tolist())
        assert sum(v["unknown"] if p in fallback else v["scores"][p] for p in pieces) == pytest.approx(best[-1])
    got = tokens.encode_and_check(docs(spark), tokens.default_model()).collect()
    assert len(got) == len(ODD) and all(r["exact"] for r in got)


def test_classifiers_learn_and_take_odd_rows(spark):
    good = [(i, words(80, i).capitalize() + ".") for i in range(120)]
    junk = [(200 + i, words(80, i).replace(" ", " $$ ").upper()) for i in range(60)]
    table = spark.createDataFrame([(i, t, int(i < 200)) for i, t in good + junk], "doc_id long, text string, quality int")
    model = quality.fit_quality(table)
    wrong = quality.score_quality(table, model, ["doc_id", "quality"]).where("(score >= 0.5) != (quality = 1)").count()
    assert wrong == 0
    assert quality.score_quality(docs(spark), model).where("score between 0 and 1").count() == len(ODD)
    assert quality.score_quality(docs(spark), quality.fit_quality(table.limit(0))).where("score = 0.5").count() == len(ODD)

    rude = spark.createDataFrame([(i, t + (" zarkon you" if i % 6 == 0 else ""), int(i % 6 == 0)) for i, t in good],
                                 "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(rude, toxicity.fit_toxicity(rude)).where("score >= 0.5").collect()
    assert {r["doc_id"] for r in found} == {i for i, _ in good if i % 6 == 0}
    assert toxicity.score_toxicity(docs(spark), toxicity.fit_toxicity(rude.limit(0))).where("score < 0.5").count() == len(ODD)


def test_lexicon_marks_texts_without_toxic_examples(spark):
    # made-up texts; the labels hold no toxic text, or only some with a word that the lexicon lacks
    clean = [(i, words(60, i), 0) for i in range(200)]
    learned = [(i, f"{t} zarkon" if i % 6 == 0 else t, int(i % 6 == 0)) for i, t, _ in clean]
    one = [(i, f"{t} idiot" if i == 0 else t, int(i == 0)) for i, t, _ in clean]
    fresh = docs(spark, [(1, f"{words(30, 900)} you worthless"), (2, f"{words(30, 901)} idiot"), (3, words(30, 902))])
    for rows in (clean, learned, one):
        model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
        assert {r["doc_id"] for r in toxicity.score_toxicity(fresh, model).where("score >= 0.5").collect()} == {1, 2}


def test_patterns_mark_texts_without_toxic_examples(spark):
    # made-up texts; none of the labelled ones is toxic
    model = toxicity.fit_toxicity(spark.createDataFrame([(i, words(60, i), 0) for i in range(200)], "doc_id long, text string, toxic int"))
    toxic = ["I will hurt you", "go on, drop dead", "what a stup1d 1d!ot", "Du bist ein Trottel"]
    clean = ["Thank you! Could you please look at room 101?", "we will help you", "1" * 200_000, "you " * 50_000]
    got = toxicity.score_toxicity(docs(spark, list(enumerate(f"{words(20, 7)} {t}" for t in toxic + clean))), model)
    assert {r["doc_id"] for r in got.where("score >= 0.5").collect()} == set(range(len(toxic)))


def test_polite_patterns_vote_for_clean():
    # votes of a toxic voter and of a polite one, made up for the test
    votes = np.array([[1, 0]] * 30 + [[1, 1]] * 4 + [[0, 1]] * 60 + [[0, 0]] * 60, bool)
    gold = np.array([1.0] * 30 + [0.0] * 124)
    p = toxicity.label_model(votes, gold, clean_voters=1)
    assert p[:30].min() > 0.5 and p[30] < p[0] and p[34:].max() < 0.5


def test_languages(spark):
    other = str.maketrans("aeiou", "éyøüw")
    rows = [(i, words(60, i) if i % 2 else words(60, i).translate(other), "k" if i % 2 else "q") for i in range(80)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(i, words(20, 900 + i) if i % 2 else words(20, 900 + i).translate(other)) for i in range(20)]
    got = languages.identify_languages(docs(spark, fresh), model).collect()
    assert all(r["lang_pred"] == ("k" if r["doc_id"] % 2 else "q") for r in got)
    none = languages.identify_languages(docs(spark, [(1, None), (2, ""), (3, "12 !?")]), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in none} == {("und", 0.0)}
