"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; the largest response of each filter feeds a softmax over languages.
The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlog.llm.storage import broadcast_if_small, stored

UNKNOWN = "und"
WINDOW_BYTES = 256
_CHUNK = 256
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class NetworkParams:
    """Shape of the network, its training, and the bound on its training sample."""

    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    epochs: int = 12
    batch: int = 64
    rate: float = 0.01
    documents_per_language: int = 500
    windows_per_document: int = 4
    seed: int = 7


class ByteNetwork:
    """The trained network: a response table per filter width and byte offset, and a dense layer."""

    def __init__(self, languages: list[str], params: NetworkParams):
        rng = np.random.default_rng(params.seed)
        self.languages = languages
        self.widths = params.widths
        self.filters = params.filters
        self.weights = {(w, j): rng.normal(0, 0.3 / np.sqrt(w), (256, params.filters)).astype(np.float32)
                        for w in params.widths for j in range(w)}
        pooled = params.filters * len(params.widths)
        self.weights["dense"] = rng.normal(0, 0.1, (pooled, len(languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _pool(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and where it stands."""
        best, where = [], []
        for w in self.widths:
            span = windows.shape[1] - w + 1
            response = self.weights[w, 0][windows[:, :span]]
            for j in range(1, w):
                response += self.weights[w, j][windows[:, j:j + span]]
            at = response.argmax(axis=1)
            best.append(np.take_along_axis(response, at[:, None, :], axis=1)[:, 0])
            where.append(at)
        return np.concatenate(best, axis=1), np.concatenate(where, axis=1)

    def _peaks(self, windows: np.ndarray) -> np.ndarray:
        """As ``_pool``, without the places."""
        best = []
        for w in self.widths:
            span = windows.shape[1] - w + 1
            response = self.weights[w, 0][windows[:, :span]]
            for j in range(1, w):
                response += self.weights[w, j][windows[:, j:j + span]]
            best.append(response.max(axis=1))
        return np.concatenate(best, axis=1)

    def _log_softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.weights["dense"] + self.weights["bias"]
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language for each window."""
        parts = [self._log_softmax(self._peaks(windows[i:i + _CHUNK])) for i in range(0, len(windows), _CHUNK)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def _gradients(self, windows: np.ndarray, target: np.ndarray) -> dict:
        pooled, where = self._pool(windows)
        delta = np.exp(self._log_softmax(pooled))
        delta[np.arange(len(target)), target] -= 1
        delta /= len(target)
        out = {"dense": np.maximum(pooled, 0).T @ delta, "bias": delta.sum(axis=0)}
        back = (delta @ self.weights["dense"].T) * (pooled > 0)
        rows, columns = np.arange(len(windows))[:, None], np.arange(self.filters)
        for k, w in enumerate(self.widths):
            part = slice(k * self.filters, (k + 1) * self.filters)
            for j in range(w):
                out[w, j] = np.zeros_like(self.weights[w, j])
                np.add.at(out[w, j], (windows[rows, where[:, part] + j], columns), back[:, part])
        return out

    def fit(self, windows: np.ndarray, target: np.ndarray, params: NetworkParams) -> ByteNetwork:
        """Minimise the cross-entropy with Adam."""
        rng = np.random.default_rng(params.seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(params.epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), params.batch):
                step += 1
                pick = order[i:i + params.batch]
                for k, g in self._gradients(windows[pick], target[pick]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    scaled = first[k] / (1 - 0.9**step)
                    self.weights[k] -= (params.rate * scaled / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def text_windows(text: bytes) -> np.ndarray:
    """The whole of ``text`` in rows of ``WINDOW_BYTES`` bytes, the last one filled with zeros."""
    count = max(1, -(-len(text) // WINDOW_BYTES))
    return np.frombuffer(text.ljust(count * WINDOW_BYTES, b"\0"), np.uint8).reshape(count, WINDOW_BYTES)


def train(labelled: DataFrame, params: NetworkParams = NetworkParams()) -> ByteNetwork | None:
    """Fit a network on ``labelled`` (``doc_id``, ``text``, ``lang``), or None if no row has a label and a text.

    At most ``documents_per_language`` documents of each language are used,
    chosen by a hash of doc_id, and of each up to ``windows_per_document``
    windows spread over the text.
    """
    known = labelled.filter("lang is not null and text is not null")
    sizes = broadcast_if_small(stored(known.groupBy("lang").count(), "languages"))
    # Four times the bound by chance first, so that ranking a large language stays small.
    drawn = known.select("doc_id", "lang").join(sizes, "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) * F.col("count") < 4 * 1_000_003 * params.documents_per_language)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stored(drawn.withColumn("n", F.row_number().over(order))
                    .filter(F.col("n") <= params.documents_per_language).select("doc_id", "lang").distinct(), "language-sample")
    step = F.greatest(F.lit(WINDOW_BYTES), F.ceil(F.length("text") / params.windows_per_document)).cast("int")
    windows = F.array_distinct(F.array(*[F.substring(F.col("text"), step * i + 1, F.lit(WINDOW_BYTES))
                                         for i in range(params.windows_per_document)]))
    rows = (known.join(chosen, ["doc_id", "lang"]).select("lang", F.explode(windows).alias("piece"))
            .filter("piece <> ''").orderBy("lang", "piece").toPandas())
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    target = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    inputs = np.concatenate([text_windows(x.encode()[:WINDOW_BYTES]) for x in rows["piece"]])
    return ByteNetwork(languages, params).fit(inputs, target, params)


def predict(texts: list[str | None], network: ByteNetwork | None) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``und`` and 0 if it is null or has no letter, or without a network."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    judged = [i for i, t in enumerate(texts) if t and any(c.group().isalpha() for c in _LETTER.finditer(t))] if network else []
    if judged:
        windows = [text_windows(texts[i].encode()) for i in judged]
        sizes = np.array([len(w) for w in windows])
        logs = network.log_probabilities(np.concatenate(windows)).astype(np.float64)
        mean = np.add.reduceat(logs, np.cumsum(sizes) - sizes) / sizes[:, None]
        odds = np.exp(mean - mean.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        for i, k, p in zip(judged, odds.argmax(axis=1), odds.max(axis=1)):
            names[i], scores[i] = network.languages[k], p
    return names, scores


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The language of every document, from its whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred`` and
    ``score``, the probability of that language, averaged over the text's
    windows on the log scale. ``und`` with score 0 is returned for a text that
    is null or has no letter, and for every text if ``network`` is None.
    Columns other than doc_id and text are never read.
    """

    def compute(batches):
        for batch in batches:
            names, scores = predict(batch.column(1).to_pylist(), network)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a known language with at least ``least_score``."""
    text = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            names, scores = predict(batch.column(text).to_pylist(), network)
            yield batch.filter(pa.array((np.array(names, object) != UNKNOWN) & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)
