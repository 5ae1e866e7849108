"""Language, toxicity and word models: held-out accuracy on made-up texts, exact counts and odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlog.llm import language, language_model, toxicity

ALPHABETS = {"aa": "the of and ing tion er on", "bb": "der die und ung keit sch ein", "cc": "le la et eau eux é que"}


def sentence(rng, parts, n):
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def languages(spark):
    """Made-up texts in three invented languages, half of them labelled."""
    rng = random.Random(0)
    rows = []
    for i in range(240):
        lang = rng.choice(list(ALPHABETS))
        rows.append((i, sentence(rng, ALPHABETS[lang].split(), rng.choice([3, 40, 300])), lang))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_language_accuracy_and_odd_texts(spark, languages):
    network = language.train(languages.filter("doc_id < 120"), language.NetworkParams(epochs=15, batch=16))
    got = {r.doc_id: r for r in language.identify(languages, network).collect()}
    right = [got[r.doc_id].lang_pred == r.lang for r in languages.filter("doc_id >= 120").collect()]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "12 %", 1), (None, "the and", 1)], "doc_id bigint, text string, score int")
    rows = language.identify(odd, network).collect()
    assert [(r.doc_id, r.lang_pred, r.score) for r in rows[:3]] == [(1, "und", 0), (2, "und", 0), (2, "und", 0)]
    assert rows[3].lang_pred in ALPHABETS
    kept = language.keep_identified(odd, network)
    assert kept.columns == odd.columns and [r.text for r in kept.collect()] == ["the and"]
    assert language.train(languages.limit(0)) is None
    assert language.identify(odd, None).filter("lang_pred = 'und'").count() == 4


def test_long_text_is_judged_by_all_of_it(spark, languages):
    network = language.train(languages, language.NetworkParams(epochs=15, batch=16))
    rng = random.Random(9)
    text = sentence(rng, ALPHABETS["aa"].split(), 100) + " " + sentence(rng, ALPHABETS["bb"].split(), 5000)
    assert language.predict([text], network)[0] == ["bb"]


def toxic_documents(n, rng):
    """Made-up documents of harmless words; toxic ones hold one sentence with an insult."""
    rows = []
    for i in range(n):
        sentences = [sentence(rng, ALPHABETS["aa"].split(), 8) for _ in range(rng.randint(1, 30))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            sentences[rng.randrange(len(sentences))] += " you " + rng.choice(["oaf", "dolt"])
        rows.append((i, ". ".join(sentences), toxic))
    return rows


def test_toxicity_is_found_and_located(spark):
    rows = toxic_documents(600, random.Random(6))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic").filter("doc_id < 400"))
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    tested = rows[400:]
    assert np.mean([(got[i].score >= 0.7) == bool(y) for i, _, y in tested]) > 0.97
    for i, text, y in tested:
        if y and got[i].score >= 0.7:
            assert any(w in text[s.start:s.end] for s in got[i].offending for w in ("oaf", "dolt"))
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "..."), (None, "you oaf")], "doc_id bigint, text string")
    scores = [r.score for r in toxicity.score(odd, model).collect()]
    assert max(scores[:3]) < 0.5 < scores[3]
    assert toxicity.train(docs, docs.select("doc_id", "toxic").limit(0)) is None
    assert {r.score for r in toxicity.score(odd, None).collect()} == {0.0}


def scored_apart(docs, training, params=language_model.ModelParams()):
    """The scores of ``docs`` under a model of ``training``, which holds other texts."""
    both = docs.withColumn("learned", F.lit(False)).unionByName(training.withColumn("learned", F.lit(True)).withColumn("doc_id", -1 - F.col("doc_id")))
    return language_model.score_texts(both, F.col("learned"), params).filter("doc_id >= 0")


def test_word_model_counts_and_probabilities(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(400)], k=rng.randint(0, 60))).upper()) for i in range(200)]
    rows += [(500, None), (501, ""), (501, ""), (None, "w1 w2 new")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    learned = F.expr("doc_id < 150 or doc_id = 501")
    counts, tokens = Counter(), {}
    for i, text in rows:
        tokens[i] = [w for w in (text or "").lower().split(" ") if w] + [None]
        if i is not None and (i < 150 or i == 501):
            counts.update(tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    params = language_model.ModelParams(listed_share=0.002)
    got = language_model.score_texts(docs, learned, params).collect()
    assert len(got) == len(rows)
    for r in got:
        found = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(t in counts for t in found), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in found), abs_tol=1e-6)
        assert r.score < 0
    assert language_model.score_texts(docs, F.lit(False)).filter("n_known = 0").count() == len(rows)


def test_word_model_knows_pairs_of_uncommon_words(spark):
    """Made-up texts in which every word has a fixed successor."""
    rng = random.Random(8)
    texts = [" ".join(f"a{i} b{i}" for i in rng.choices(range(1200), [3] * 600 + [1] * 600, k=60)) for _ in range(800)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    some = range(700, 1100)
    docs = spark.createDataFrame([(1, " ".join(f"a{i} b{i}" for i in some)), (2, " ".join(f"a{i} b{i + 1}" for i in some))], "doc_id bigint, text string")
    for params in (language_model.ModelParams(), language_model.ModelParams(listed_share=0.0005)):
        score = {r.doc_id: r.score for r in scored_apart(docs, training, params).collect()}
        assert score[1] > score[2] + 400


def test_word_model_sums_to_one(spark):
    """The chances of all first words, worked out from texts of one and two words, and of the empty text."""
    rng = random.Random(9)
    training = [(i, " ".join(rng.choice(["a b", "c", "b a d"]) for _ in range(rng.randint(0, 4)))) for i in range(60)]
    words = ["a", "b", "c", "d", "unseen"]
    texts = ["", *words, *[f"{v} {w}" for v in words for w in words]]
    frames = [spark.createDataFrame(rows, "doc_id bigint, text string") for rows in (list(enumerate(texts)), training)]
    for share in (2e-6, 0.15):
        got = {r.doc_id: 10 ** r.score for r in scored_apart(*frames, language_model.ModelParams(listed_share=share)).collect()}
        one, two = np.array([got[i] for i in range(1, 6)]), np.array([got[i] for i in range(6, 31)]).reshape(5, 5)
        first = np.linalg.solve(np.eye(5) - two / one, one)
        assert math.isclose(first.sum() + got[0], 1, abs_tol=1e-6)


def test_word_model_adds_scores_by_ranges_of_texts(spark):
    """Each of 5 buckets adds to all of 20,000 texts of two files, but makes few rows."""
    rows = np.concatenate([np.arange(10_000), (1 << 33) + np.arange(10_000)])
    parts = pa.Table.from_batches([language_model.sums_by_range(np.repeat(rows, 2), np.ones(40_000), np.full(40_000, -0.5), np.full(40_000, k)) for k in range(5)])
    assert parts.num_rows == 5 * 4
    got = language_model.add_ranges(spark.createDataFrame(parts)).toPandas().sort_values("row")
    assert got["row"].tolist() == rows.tolist()
    assert {tuple(r) for r in got[["known", "base", "more"]].to_numpy()} == {(10, -5, 20)}


def mixed(pairs, weights):
    """Expectation-maximisation over (context, first estimate, second estimate) of every event, one weight per context."""
    for _ in range(40):
        sums = {}
        for k, a, b in pairs:
            w = weights.get(k, 0.5)
            sums.setdefault(k, []).append(w * a / (w * a + (1 - w) * b))
        weights = {k: sum(v) / len(v) for k, v in sums.items()}
    return weights


def test_word_model_equals_plain_interpolation(spark):
    """Made-up texts, scored event by event in plain Python, with words and pairs listed, in buckets or both."""
    rng = random.Random(10)
    texts = []
    for i in range(400):
        words = [rng.choices(range(300), [1 / (k + 1) for k in range(300)])[0]]
        while rng.random() < 0.97:
            words.append((words[-1] * 7 + 1) % 300 if rng.random() < 0.5 else rng.choices(range(300), [1 / (k + 1) for k in range(300)])[0])
        texts.append((i, " ".join(f"w{w}" for w in words)))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    held = {r.doc_id for r in docs.filter("pmod(xxhash64(doc_id), 10) = 0").collect()}
    tokens = {i: [None, *text.split(), None] for i, text in texts}
    pairs = {i: list(zip(t, t[1:])) for i, t in tokens.items()}
    fit_pairs, all_pairs = (Counter(p for i in pairs if i < 350 and (whole or i not in held) for p in pairs[i]) for whole in (False, True))

    def counts(of):
        before, after = Counter(), Counter()
        for (v, w), n in of.items():
            before[v] += n
            after[w] += n
        return before, after, sum(of.values())

    (fit_before, fit_after, fit_total), (before, after, total) = counts(fit_pairs), counts(all_pairs)
    events = [p for i in pairs if i < 350 and i in held for p in pairs[i]]
    own = mixed([(0, fit_after[w] / fit_total, 1 / (len(after) + 1)) for _, w in events], {})[0]
    alone = lambda n, of: own * n / of + (1 - own) / (len(after) + 1)
    bucket = lambda n: int(math.log2(n + 1))
    weights = mixed([(bucket(fit_before[v]), fit_pairs[v, w] / fit_before[v], alone(fit_after[w], fit_total)) for v, w in events if fit_before[v]], {})
    for k in range(bucket(max(before.values())) + 1):
        weights[k] = 0 if not k else float(np.interp(k, sorted(j for j in weights if j), [weights[j] for j in sorted(weights) if j]))

    def expected(i):
        parts = [(weights[bucket(before[v])], all_pairs[v, w] / max(before[v], 1), alone(after[w], total)) for v, w in pairs[i]]
        return sum(math.log10(a * p + (1 - a) * q) for a, p, q in parts)

    found = []
    for share, frequent, size in ((1e-6, 1000, 500_000), (0.003, 10, 400), (0.5, 1, 100)):
        params = language_model.ModelParams(listed_share=share, frequent=frequent, bucket_pairs=size)
        found.append({r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 350, params).collect()})
    for i in tokens:
        assert math.isclose(found[0][i], expected(i), rel_tol=0.01, abs_tol=0.05)
        assert all(math.isclose(found[0][i], other[i], rel_tol=1e-6) for other in found[1:])
