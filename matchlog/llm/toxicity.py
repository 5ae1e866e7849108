"""Toxicity scores by multiple-instance learning.

A document is a bag of sentences and carries one label. Each sentence gets a
probability from its words; the document is toxic unless every sentence is
harmless (noisy-or). Training fits the sentence model through the document
labels, which lets the model point at the sentences that carry the label.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class TrainingParams:
    """Bound on the training sample, and how the sentence model is fitted.

    A trait takes part if ``min_documents`` toxic documents have it, and a
    toxic document has it ``lift`` times as often as a harmless one.
    """

    documents_per_label: int = 2000
    min_documents: int = 3
    lift: float = 3.0
    steps: int = 300
    rate: float = 0.1
    penalty: float = 2e-5


def traits(word: str) -> list[str]:
    """A word and its beginnings, which inflected forms of one insult share."""
    return [word, *[word[:n] + "-" for n in (4, 5, 6) if len(word) >= n]]


class WordWeights(dict):
    """The weight of each word: the sum over its traits, computed when a word is first met."""

    most = 500_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = total = sum(self.weights.get(t, 0.0) for t in traits(word))
        return total


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a toxic sentence: a bias and a weight for each trait of its distinct words."""

    bias: float
    weights: dict[str, float]


def _softplus(z):
    return np.logaddexp(0, z)


def fit(texts: list[str], labels: np.ndarray, importance: np.ndarray, params: TrainingParams) -> SentenceModel:
    """Fit the sentence model to document ``labels`` by gradient descent on the noisy-or likelihood."""
    bags = [[set(WORD.findall(s.lower())) for s in SENTENCE.findall(t)] or [set()] for t in texts]
    seen = Counter(), Counter()
    for bag, label in zip(bags, labels):
        seen[label].update({t for w in set().union(*bag) for t in traits(w)})
    harmless, toxic = np.bincount(labels, minlength=2)
    chosen = {t: i for i, t in enumerate(sorted(t for t, n in seen[1].items() if n >= params.min_documents
                                                and n * harmless > params.lift * seen[0][t] * toxic))}
    features, sentence_of, document_of = [], [], []
    for d, bag in enumerate(bags):
        for words in bag:
            found = [chosen[t] for w in words for t in traits(w) if t in chosen]
            features += found
            sentence_of += repeat(len(document_of), len(found))
            document_of.append(d)
    features, sentence_of, document_of = (np.array(x, np.int64) for x in (features, sentence_of, document_of))
    weights, bias = np.zeros(len(chosen)), -4.0
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, params.steps + 1):
        z = bias + np.bincount(sentence_of, weights[features], len(document_of))
        clean = np.exp(-np.bincount(document_of, _softplus(z), len(texts)))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * importance / importance.sum()
        slope = pull[document_of] * np.exp(-_softplus(-z))
        grad = np.append(np.bincount(features, slope[sentence_of], len(chosen)) + params.penalty * weights, slope.sum())
        first += 0.1 * (grad - first)
        second += 0.01 * (grad * grad - second)
        move = params.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return SentenceModel(float(bias), {t: float(weights[i]) for t, i in chosen.items() if abs(weights[i]) > 1e-3})


def train(docs: DataFrame, labels: DataFrame, params: TrainingParams = TrainingParams()) -> SentenceModel | None:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``documents_per_label`` documents of each label are used, chosen
    by a hash of doc_id and weighted by how many they stand for. None if
    either label has no document. A document with both labels is toxic.
    """
    marks = (labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    by_label = [marks.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(params.documents_per_label) for y in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(by_label[0].union(by_label[1])), "doc_id").filter("text is not null")
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"]))
    if rows["toxic"].nunique() < 2:
        return None
    stands_for = dict(marks.groupBy("toxic").count().collect())
    used = rows["toxic"].value_counts()
    importance = rows["toxic"].map({y: stands_for[y] / used[y] for y in (0, 1)}).to_numpy()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy(), importance, params)


def judge(text: str, bias: float, weights: WordWeights, offending_from: float) -> tuple[float, list[dict]]:
    """Probability that ``text`` is toxic, and its sentences with a probability of ``offending_from`` or more."""
    get, z, spans = weights.__getitem__, [], []
    for m in SENTENCE.finditer(text):
        z.append(bias + sum(map(get, set(WORD.findall(m[0].lower())))))
        spans.append(m.span())
    if not z:
        z, spans = [bias], [(0, 0)]
    z = np.array(z)
    chance = np.exp(-_softplus(-z))
    found = [{"start": spans[i][0], "end": spans[i][1], "score": float(chance[i])} for i in np.flatnonzero(chance >= offending_from)]
    return float(-np.expm1(-_softplus(z).sum())), found


def score(docs: DataFrame, model: SentenceModel | None, offending_from: float = 0.5) -> DataFrame:
    """The toxicity of every document and where it stands.

    Returns one row per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and
    ``offending``, the sentences at fault as code point positions ``start``
    and ``end`` (exclusive) with their own ``score``. A null or empty text is
    scored as one sentence without words. Without a model every score is 0.
    Only doc_id and text are read.
    """

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def compute(batches):
        weights = WordWeights(model.weights if model else {})
        for batch in batches:
            judged = [judge(t or "", model.bias, weights, offending_from) if model else (0.0, []) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in judged], pa.float64()), pa.array([s for _, s in judged], spans)],
                ["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        compute, "doc_id bigint, score double, offending array<struct<start:int,end:int,score:double>>")
