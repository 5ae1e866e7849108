"""Quality rules whose cutoffs come with a guarantee on good documents.

Each rule measures one kind of junk. Its cutoff is chosen on labelled
documents: only cutoffs are eligible for which an exact binomial test shows
that the share of good documents rejected stays below a limit, in every
stratum (language) by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlog.llm.columns import WHITE_SPACE, let, log_factorial, split_words
from matchlog.llm.storage import broadcast_if_small, stored

SYMBOLS = "#*$%&|<>"
RULES = ("symbol_share", "duplicate_line_share", "repeated_word_share")
_EXACT_TERMS = 1000


@dataclass(frozen=True)
class RiskParams:
    """The guarantee: with probability ``1 - error`` no stratum loses more than ``false_rejection`` of its good documents.

    Every language is a stratum, and so are the documents without one.
    ``cost`` is how many junk documents a cutoff must catch to make up for
    one good document lost.
    """

    false_rejection: float = 0.03
    error: float = 0.05
    steps: int = 100
    cost: float = 5.0


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of three words that occurs twice or more."""

    def count(w):
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        windows = F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    def covered(h):
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                                   | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            let(placed, twice), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(words, count)


def measure(docs: DataFrame) -> DataFrame:
    """The counts behind the rules, for every row of ``docs``.

    Returns ``doc_id``, ``lang``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lines`` (lines with a word) and
    ``text_key``, a hash of the text.
    A null text has no words and no lines.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "")
    return docs.select(
        "doc_id", "lang",
        let(split_words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"), _repeated_words(w).cast("bigint").alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n_lines"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))).alias("l"),
        F.xxhash64("text").alias("text_key"),
    ).select("doc_id", "lang", "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "text_key")


def _levels(params: RiskParams) -> Column:
    """Each rule's value on a scale of 0 to ``steps``; a document is rejected above the cutoff."""
    share = lambda a, b: F.ceil(F.least(F.lit(1.0), F.col(a) / F.greatest(F.col(b), F.lit(1))) * params.steps).cast("int")
    values = (share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"))
    return F.array(*[F.struct(F.lit(r).alias("rule"), v.alias("level")) for r, v in zip(RULES, values)])


def _stratum() -> Column:
    """The language after an equals sign, or an empty string for null, so that null can be grouped and joined."""
    return F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of probability ``p``, for k below the mean; else 1.

    Terms are summed from k downwards. Past the first thousand the rest is
    replaced by its geometric bound, so the result is never too small.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    ratio = lambda i: i * (1 - p) / ((n - i + 1) * p)
    start = F.struct(top.alias("term"), top.alias("total"))

    def step(acc, j):
        term = acc["term"] * ratio(k - j)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    last = F.least(k, F.lit(float(_EXACT_TERMS)))
    summed = F.aggregate(F.sequence(F.lit(0), last.cast("int")), start, step, lambda a: a["total"] + F.when(
        k > _EXACT_TERMS, a["term"] / (1 - ratio(k - last))).otherwise(0.0))
    return F.when(k < n * p, F.least(F.lit(1.0), summed)).otherwise(1.0)


def learn_cutoffs(measured: DataFrame, labels: DataFrame, params: RiskParams = RiskParams()) -> DataFrame:
    """``stratum``, ``rule`` and ``cutoff`` for every rule that may be applied in a stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk); other values
    are ignored, and a document with both counts as good. The limit is
    shared out over the rules and the allowed error over rules and strata.
    Cutoffs of a rule are tested from the most lenient one on until one fails;
    in such a fixed order each test may use the full error.
    """
    marks = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    counts = stored(measured.join(marks, "doc_id").select(_stratum().alias("stratum"), "good", F.explode(_levels(params)).alias("r"))
                    .groupBy("stratum", "r.rule", "r.level").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("junk")),
                    "rule-levels")
    sizes = counts.groupBy("stratum", "rule").agg(F.sum("good").alias("n"))
    tests = F.broadcast(counts.select("stratum").distinct().agg((F.count("*") * len(RULES)).alias("tests")))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(params.steps))).alias("level"))
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    lost = lambda c: F.coalesce(F.sum(c).over(above), F.lit(0))
    tried = (grid.join(counts, ["stratum", "rule", "level"], "left")
             .select("stratum", "rule", "n", "level", lost("good").alias("k"), lost("junk").alias("caught"))
             .crossJoin(tests)
             .withColumn("safe", binomial_tail(F.col("k"), F.col("n"), params.false_rejection / len(RULES)) <= params.error / F.col("tests")))
    gain = F.struct((F.col("caught") - params.cost * F.col("k")).alias("gain"), "level")
    return (tried.filter("safe").groupBy("stratum", "rule").agg(F.max(gain).alias("best"))
            .filter("best.gain > 0").select("stratum", "rule", F.col("best.level").alias("cutoff")))


def judge(measured: DataFrame, cutoffs: DataFrame, params: RiskParams = RiskParams()) -> DataFrame:
    """``measured`` with ``base_failed``, ``failed_rules`` and ``kept``.

    The base rules reject texts under 50 words and texts of which over half
    the words repeat. Without a cutoff for its stratum a rule rejects
    nothing.
    """
    by_stratum = stored(cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "cutoffs")
    failed = F.transform(F.filter(_levels(params), lambda r: F.coalesce(r["level"] > F.try_element_at("cutoffs", r["rule"]), F.lit(False))),
                         lambda r: r["rule"])
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("stratum", _stratum()).join(broadcast_if_small(by_stratum, 100_000), "stratum", "left")
            .withColumns({"base_failed": base, "failed_rules": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("stratum", "cutoffs"))


def drop_rejected(docs: DataFrame, labels: DataFrame, params: RiskParams = RiskParams()) -> DataFrame:
    """``docs`` without the documents that the rules reject.

    A document is judged by its text and language, so of rows that share a
    doc_id only those rejected go.
    """
    measured = stored(measure(docs), "measures")
    judged = judge(measured, learn_cutoffs(measured, labels, params), params)
    rejected = stored(judged.filter(~F.col("kept")).select("text_key", "lang").distinct(), "rejected")
    return docs.join(broadcast_if_small(rejected), (F.xxhash64(docs["text"]) == rejected["text_key"]) & docs["lang"].eqNullSafe(rejected["lang"]), "left_anti")
