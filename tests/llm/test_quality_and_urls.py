"""Quality measures and cutoffs, and url verdicts, against plain Python."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from matchlog.llm.quality import RiskParams, binomial_tail, drop_rejected, judge, learn_cutoffs, measure
from matchlog.llm.urls import beta_above, judge_urls, reputations

SPACE = " \t\n\x0b\f\r"


def words_of(text):
    for s in SPACE[1:]:
        text = text.replace(s, " ")
    return [w for w in text.split(" ") if w]


def plain_counts(text):
    text = text or ""
    words = words_of(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in text.split("\n") if words_of(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "one", "a b", "a a a a", "a b c a b c", "x\n\nx\n \nx", "é#*$%&|<>\u00a0b c", "t\r\nt\r\n", "a b c d\x0ba b c"]
    texts += ["".join(rng.choice(["a", "b", "cc", " ", "\n", "#"]) for _ in range(n)) for n in (50, 200, 1000, 30000)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100, .01), (3, 700, .01), (40, 5000, .01), (1500, 200000, .01), (10, 100, .01)]
    for k, n, p in cases:
        got = spark.range(1).select(binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        terms = [math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p))
                 for i in range(k + 1)]
        assert math.isclose(got, sum(terms) if k < n * p else 1.0, rel_tol=1e-6)


def labelled_documents(spark, good=4000, junk=800):
    """Made-up documents: junk carries symbols, and one good one in 200 does too."""
    text, symbols = (" ".join(f"{w}{i}" for i in range(80)) for w in ("w", " ##"))
    rows = [(i, text + (symbols if i >= good or i % 200 == 0 else ""), "en" if i % 2 else "de", int(i < good)) for i in range(good + junk)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    return docs.drop("quality"), docs.select("doc_id", "quality")


def test_cutoffs_catch_junk_within_the_limit(spark):
    docs, labels = labelled_documents(spark)
    measured = measure(docs)
    cutoffs = learn_cutoffs(measured, labels, RiskParams(false_rejection=0.06))
    assert {r.rule for r in cutoffs.collect()} == {"symbol_share"}
    kept = judge(measured, cutoffs).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, kept))
    assert kept[1] >= 0.94 and kept[0] == 0


def test_each_language_has_its_own_cutoffs(spark):
    """Made-up documents: symbols mark junk in German, while all good Polish ones and those without a language have them."""
    docs, labels = labelled_documents(spark)
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 400 == 0, "pl").when(F.col("doc_id") % 400 == 200, None).otherwise("de"))
    measured = measure(docs)
    kept = judge(measured, learn_cutoffs(measured, labels, RiskParams(false_rejection=0.06))).join(labels, "doc_id")
    assert kept.filter("quality = 1 and not kept").count() == 0
    assert kept.filter("quality = 0 and lang = 'de' and kept").count() == 0


def test_too_few_labels_reject_nothing(spark):
    docs, labels = labelled_documents(spark, 40, 10)
    assert drop_rejected(docs, labels).count() == 50
    assert drop_rejected(docs, labels.limit(0)).columns == docs.columns
    assert drop_rejected(docs.limit(0), labels).count() == 0


def test_url_parts_rules_and_reputation(spark):
    pages = [
        (1, "http://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        (2, "https://example.org/en/1", "example.org", "/en/1", "example.org/en/1", "block"),
        (3, "https://badexample.org/en/1", "badexample.org", "/en/1", "org/", "allow"),
        (4, "x://org", "org", "", None, "allow"),
        (5, "https://a.com/de/5#://b.org/", "a.com", "/de/5", "com/de/", "block"),
        (6, "no scheme", "", "", None, "allow"), (7, None, "", "", None, "allow"), (8, "", "", "", None, "allow"),
        (9, "http://spam.net?q=/a/b", "spam.net", "", None, "block"), (9, "http://good.net/\n/a", "good.net", "/\n/a", None, "allow"),
    ]
    outcomes = [("http://spam.net/1", 1)] * 40 + [("http://good.net/1", 0)] * 40 + [("http://new.net/1", 1), (None, 1), ("x", None)]
    hosts = reputations(spark.createDataFrame(outcomes, "url string, bad int"))
    frame = spark.createDataFrame([p[:2] + ("clash",) for p in pages], "page_id bigint, url string, verdict string")
    got = [tuple(r)[:5] for r in judge_urls(frame, hosts).collect()]
    assert sorted(got, key=str) == sorted([(p[0], *p[2:]) for p in pages], key=str)
    share = {r.host: r.bad_share for r in hosts.collect()}
    assert 0.1 < share["new.net"] < 0.95 < share["spam.net"]
    assert judge_urls(frame.limit(0), hosts).count() == 0
    none = reputations(spark.createDataFrame([], "url string, bad int"))
    assert {r.verdict for r in judge_urls(frame, none).collect() if not r.rule} == {"allow"}


def test_unlabelled_hosts_are_judged_by_their_domain_or_suffix(spark):
    labelled = [(f"http://h{i}.bad.net/", 1) for i in range(5)] + [(f"http://h{i}.good{i}.net/", 0) for i in range(8)]
    labelled += [(f"http://h.d{i}.evil/", 1) for i in range(5)]
    hosts = reputations(spark.createDataFrame(labelled * 40, "url string, bad int"))
    expected = {"http://new.bad.net/": "block", "http://bad.net/": "block", "http://new.good1.net/": "allow", "http://new.d7.evil/": "block",
                "http://new.d7.net/": "allow", "http://new.other/": "allow", "http://h1.bad.net/": "block", "no host": "allow"}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id bigint, url string")
    got = {r.page_id: (r.verdict, r.bad_share is None) for r in judge_urls(pages, hosts, ()).collect()}
    assert got == {i: (v, "h1" not in url) for i, (url, v) in enumerate(expected.items())}


def test_beta_tail(spark):
    got = spark.range(1).select(beta_above(F.lit(3.0), F.lit(2.0), 0.5), beta_above(F.lit(400.0), F.lit(100.0), 0.5)).first()
    assert abs(got[0] - 0.6875) < 2e-3 and got[1] > 0.999
    steep = spark.range(1).select(beta_above(F.lit(1.0), F.lit(0.1), 0.5), beta_above(F.lit(0.1), F.lit(0.1), 0.5)).first()
    assert abs(steep[0] - 0.5 ** 0.1) < 2e-3 and abs(steep[1] - 0.5) < 2e-3
