"""The operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.llm import contamination, language, language_model, packing, quality, repeated_text, simhash, toxicity, urls, webpages, whitening
from matchlog.llm.columns import fold
from matchlog.llm.storage import stored
from matchlog.sources.tables import read_table


def _held_out(folds: int, number: int) -> Column:
    """Whether a document is kept out of training; never for one without doc_id."""
    return F.coalesce(fold(F.col("doc_id"), folds) == number, F.lit(False))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``bad`` of the pages whose document is labelled.

    A page's document is the number after the language in its path. It is bad
    if it is of low quality or toxic.
    """
    numbered = pages.select("url", F.regexp_extract(urls.path_of(F.col("url")), r"^/[a-z]+/([0-9]{1,18})", 1).alias("number"))
    marks = labels.select(F.col("doc_id").cast("string").alias("number"),
                          F.greatest(1 - F.col("quality"), F.col("toxic")).cast("int").alias("bad"))
    return numbered.filter("number <> ''").join(marks, "number").select("url", "bad")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url, by the listed rules and else by its host's reputation."""
    pages = read_table(spark, tables_dir, "pages")
    hosts = stored(urls.reputations(page_outcomes(pages, read_table(spark, tables_dir, "labels"))), "reputations")
    return urls.judge_urls(pages, hosts)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    return webpages.extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    network = language.train(docs.filter(~_held_out(3, 1)))
    return language.identify(docs, network).select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    measured = stored(quality.measure(read_table(spark, tables_dir, "documents")), "measures")
    cutoffs = quality.learn_cutoffs(measured, read_table(spark, tables_dir, "labels"))
    return quality.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scores = language_model.score_texts(docs, ~_held_out(7, 2))
    return scores.withColumn("held_out", _held_out(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items."""
    return contamination.find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and its offending sentences, by a model trained on two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").filter(~_held_out(3, 1)))
    return toxicity.score(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the sixteen leading components, whitened."""
    return whitening.whitened_embeddings(read_table(spark, tables_dir, "embeddings"))


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without repeated passages, and a digest of it."""
    return repeated_text.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
