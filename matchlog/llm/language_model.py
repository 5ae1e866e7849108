"""Scoring texts with a word model by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the
word before it, how often it occurs at all, and an even share for every word.
The weight of the first depends on how often the word before was seen. All
weights are learned on counts held out from the estimates.

The probability of a pair is that of its words by themselves times a gain,
which only pairs seen in training have. Pairs of two very frequent words are
counted in a table of fixed size. Every other pair is rare, and so makes no hot
key: all its places go to one bucket of pairs, in compact form and only once.
The buckets serve to learn the weights and then to score. A pair of two unlisted
words lies in the buckets of both, as each knows only its own word's count.
What a bucket adds to the texts' scores goes back in one row per range of texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlog.llm.storage import stored

END = b"\n"
_FLUSH = 400_000
_SCATTER = 800_000
_BUCKETS = 64
_RANGE = 1 << 13
_STEPS = 8
_UNSEEN = -(1 << 20)


@dataclass(frozen=True)
class ModelParams:
    """Words with a share of ``listed_share`` of all tokens are listed, which bounds the list that goes to every task.

    Pairs of the ``frequent`` most frequent words are counted in one table.
    One in ``held_out`` training documents serves to learn the weights. A
    bucket holds about ``bucket_pairs`` places of pairs.
    """

    listed_share: float = 1e-6
    frequent: int = 1000
    held_out: int = 10
    rounds: int = 40
    bucket_pairs: int = 500_000


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def count_words(training: DataFrame) -> DataFrame:
    """``word`` with its ``fitted`` and ``held`` counts, from ``text`` (binary) and the flag ``is_held``."""

    def count(batches):
        counts = Counter(), Counter()

        def rows():
            words = list(counts[0].keys() | counts[1].keys())
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts]],
                                             ["word", "fitted", "held"])
            for c in counts:
                c.clear()
            return out

        for batch in batches:
            for text, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[held].update(_words(text))
                counts[held][END] += 1
                if len(counts[0]) + len(counts[1]) > _FLUSH:
                    yield rows()
        yield rows()

    return (training.select("text", "is_held").mapInArrow(count, "word binary, fitted bigint, held bigint")
            .groupBy("word").agg(F.sum("fitted").alias("fitted"), F.sum("held").alias("held")))


class _Numbers(dict):
    """The numbers of the listed words; any other word gets a negative one from its hash."""

    def __missing__(self, word: bytes) -> int:
        return (xxhash.xxh64_intdigest(word, 42) | 1 << 63) - (1 << 64)


def _hashed(word: Column) -> Column:
    """The number of an unlisted word."""
    return F.xxhash64(word).bitwiseOR(F.lit(-(1 << 63)))


@dataclass
class WordList:
    """The listed words by number, with their counts; number 0 is the end of a text."""

    numbers: _Numbers
    fitted: np.ndarray
    counts: np.ndarray

    def place(self, words: list[bytes]) -> np.ndarray:
        """The numbers of a text's words, between the end of the text before and its own."""
        return np.fromiter(map(self.numbers.__getitem__, [END, *words, END]), np.int64, len(words) + 2)

    def place_listed(self, words: list[bytes]) -> np.ndarray:
        """As ``place``, with -1 for every unlisted word, which is faster."""
        return np.fromiter(map(self.numbers.get, [END, *words, END], repeat(-1)), np.int64, len(words) + 2)

    def most_frequent(self, n: int) -> WordList:
        return WordList(_Numbers((w, i) for w, i in self.numbers.items() if i < n), self.fitted[:n], self.counts[:n])

    @staticmethod
    def pairs(batches, size: int, place):
        """All neighbouring numbers of the texts in ``batches`` (row, text, role), in runs of ``size`` or a little more.

        Yields the numbers before and after, and the row and role of their text.
        ``place`` numbers the words of a text.
        """
        placed, marks, held = [], [], 0

        def run():
            lengths = [len(n) - 1 for n in placed]
            return (*(np.concatenate([n[part] for n in placed]) for part in (slice(None, -1), slice(1, None))),
                    *(np.repeat(np.array(m, np.int64), lengths) for m in zip(*marks)))

        for batch in batches:
            for row, text, role in zip(*(c.to_pylist() for c in batch.columns)):
                placed.append(place(_words(text)))
                marks.append((row, role))
                held += len(placed[-1])
                if held > size:
                    yield run()
                    placed, marks, held = [], [], 0
        if placed:
            yield run()


def list_words(vocabulary: DataFrame, least: float) -> WordList:
    """The words seen ``least`` times or more, most frequent first."""
    count = F.col("fitted") + F.col("held")
    rows = vocabulary.filter((count >= least) | (F.col("word") == END)).select("word", "fitted", count.alias("n")).toPandas()
    rows["word"] = rows["word"].map(bytes)
    ends = rows[rows["word"] == END]
    rows = rows[rows["word"] != END].sort_values(["n", "word"], ascending=[False, True])
    with_end = lambda c: np.append(ends[c].sum(), rows[c]).astype(np.int64)
    return WordList(_Numbers({w: i for i, w in enumerate([END, *rows["word"]])}), with_end("fitted"), with_end("n"))


def mixture_weights(estimates: np.ndarray, times: np.ndarray, bucket: np.ndarray, buckets: int, rounds: int) -> np.ndarray:
    """Weights of each bucket's mixture by expectation-maximisation.

    ``estimates`` has a row per held-out event and a column per estimate,
    ``times`` says how often the event was seen. A bucket without events
    keeps equal weights.
    """
    weights = np.full((buckets, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(rounds):
        parts = weights[bucket] * estimates
        parts *= (times / np.maximum(parts.sum(axis=1), 1e-300))[:, None]
        sums = np.stack([np.bincount(bucket, p, buckets) for p in parts.T], axis=1)
        total = sums.sum(axis=1, keepdims=True)
        weights = np.where(total > 0, sums / np.maximum(total, 1e-300), weights)
    return weights


def word_weight(vocabulary: DataFrame, rounds: int) -> float:
    """The weight of a word's own count against an even share for every word, learned on held-out counts.

    Counts are grouped on a logarithmic scale, which bounds the summary.
    """
    step = F.when(F.col("fitted") > 0, F.floor(F.log2("fitted") * _STEPS)).otherwise(-1)
    rows = vocabulary.groupBy(step.alias("step")).agg(F.sum("fitted").alias("fitted"), F.sum("held").alias("held"), F.count("*").alias("words")).toPandas()
    if not rows["held"].sum() or not rows["fitted"].sum():
        return 0.5
    own = rows["fitted"] / rows["words"] / rows["fitted"].sum()
    even = np.full(len(rows), 1 / (rows["words"].sum() + 1))
    return float(mixture_weights(np.stack([own, even], axis=1), rows["held"].to_numpy(), np.zeros(len(rows), np.int64), 1, rounds)[0, 0])


_EVENTS = "bucket bigint, step bigint, held bigint"
_OPEN = ["number", "row", "role", "fitted", "n", "before_fitted", "before_n"]
# What a training text serves for; others are only scored.
_FITTED, _HELD = 1, 2


def count_frequent_pairs(texts: DataFrame, words: WordList) -> np.ndarray:
    """How often each of a few frequent ``words`` follows another: fitted counts, then held-out ones."""
    frequent = len(words.counts)

    def count(batches):
        counts = np.zeros(2 * frequent * frequent, np.int64)
        for before, after, _, role in words.pairs(batches, _FLUSH, words.place_listed):
            chosen = np.minimum(before, after) >= 0
            counts += np.bincount(((role - 1) * frequent + before)[chosen] * frequent + after[chosen], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "n"])

    rows = (texts.filter("role > 0").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))).toPandas()
    counts = np.zeros(2 * frequent * frequent, np.int64)
    counts[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return counts.reshape(2, frequent, frequent)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed; the first as differences, so it should rise slowly."""
    table = np.stack([np.diff(columns[0], prepend=0), *columns[1:]])
    return pa.compress(np.ascontiguousarray(table.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1)).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, columns: int = 3) -> list[np.ndarray]:
    """The columns of ``size`` numbers that were packed."""
    planes = np.frombuffer(pa.decompress(packed, 8 * columns * size, "zstd", asbytes=True), np.uint8).reshape(columns, 8, size)
    first, *others = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64).reshape(columns, size)
    return [np.cumsum(first), *others]


def bucket_pairs(texts: DataFrame, words, model: Estimates, frequent: int, buckets: int) -> DataFrame:
    """The places of all pairs but those of two frequent words, one row per bucket: ``size`` and ``packed``.

    Each bucket also has a summary of its held-out ``events``, and the
    ``unlisted`` places, whose word after isn't counted yet (see ``_places``).

    A place has the numbers before and after, and a code of its text's row,
    its role and whether it is the copy kept for the word after. A bucket
    holds all places of its pairs, sorted, and all those of its unlisted words.
    """

    def scatter(batches):
        for before, after, row, role in words.value.pairs(batches, _SCATTER, words.value.place):
            places = np.stack([row * 8 + role * 2, before, after, np.where(before < 0, before, np.where(after < 0, after, before << 32 | after))])
            places = places[:, (np.minimum(before, after) < 0) | (np.maximum(before, after) >= frequent)]
            copies = places[:, np.maximum(places[1], places[2]) < 0]
            copies[0] += 1
            copies[3] = copies[2]
            places = np.concatenate([places, copies], axis=1)
            bucket = (places[3].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            parts = np.split(places[:3, order], starts[1:], axis=1) if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([p.shape[1] for p in parts], pa.int64()), pa.array([_packed(*p) for p in parts], pa.binary())],
                                             ["bucket", "size", "packed"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [_unpacked(p, n) for p, n in zip(table["packed"].to_pylist(), table["size"].to_pylist())]
        code, before, after = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((code & 1, after, before))
        before, after, code = before[order], after[order], code[order]
        p = _places(before, after, code, words.value)
        events = model.events(p["fitted"], p["before_fitted"], p["after_fitted"], (p["role"] == _HELD) & (np.maximum(before, after) >= 0))
        unlisted = pa.RecordBatch.from_arrays([pa.array(p[c][p["open"] & (p["n"] > 0)]) for c in _OPEN], _OPEN)
        whole = lambda rows: pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.to_struct_array())
        return pa.table({"size": [len(code)], "packed": pa.array([_packed(before, after, code)], pa.binary()), "events": whole(events), "unlisted": whole(unlisted)})

    return (texts.mapInArrow(scatter, "bucket bigint, size bigint, packed binary")
            .groupBy("bucket").applyInArrow(merge, f"size bigint, packed binary, events array<struct<{_EVENTS}>>, unlisted array<struct<{', '.join(f'{c}: bigint' for c in _OPEN)}>>"))


def _totals(keys: np.ndarray, *weights: np.ndarray) -> list[np.ndarray]:
    """For every key, the sums of the ``weights`` over all equal keys."""
    _, at = np.unique(keys, return_inverse=True)
    return [np.bincount(at, w)[at].astype(np.int64) for w in weights]


def _places(before: np.ndarray, after: np.ndarray, code: np.ndarray, words: WordList) -> dict[str, np.ndarray]:
    """The sorted places of a bucket with the counts of their pair and words, fitted ones and all.

    The count of the word after is that of the bucket's places alone, and so
    not valid, where both words are unlisted and the place isn't the copy.
    """
    copy, role = (code & 1).astype(bool), code >> 1 & 3
    found = {"before": before, "after": after, "number": after, "row": code >> 3, "role": role, "copy": copy, "open": (np.maximum(before, after) < 0) & ~copy}
    is_new = np.ones(len(code), bool)
    is_new[1:] = (np.diff(before) != 0) | (np.diff(after) != 0) | (np.diff(copy.astype(np.int8)) != 0)
    pair = np.cumsum(is_new) - 1
    for name, chosen, listed in (("fitted", role == _FITTED, words.fitted), ("n", role > 0, words.counts)):
        found[name] = np.bincount(pair, chosen)[pair].astype(np.int64)
        for side, number, own in (("before", before, ~copy), ("after", after, (before >= 0) | copy)):
            seen = listed[np.maximum(number, 0)]
            rare = number < 0
            seen[rare] = _totals(number[rare], (chosen & own)[rare])[0]
            found[f"{side}_{name}"] = seen
    return found


@dataclass
class Estimates:
    """The model's estimates from counts; ``weights`` are those of the pair, by how often the word before was seen."""

    total: int
    fitted: int
    distinct: int
    own: float
    weights: np.ndarray

    def alone(self, seen, tokens):
        """The probability of a word by itself."""
        return self.own * seen / max(tokens, 1) + (1 - self.own) / (self.distinct + 1)

    def base(self, seen):
        return np.log10((seen + 1) / (self.total + self.distinct + 1))

    def rest(self, before):
        """The log of the weight left to the words by themselves."""
        return np.log10(1 - self.weights[np.log2(before + 1).astype(np.int64)])

    def gain(self, n, before, after):
        """What a pair adds to the log-probability of its second word."""
        weight = self.weights[np.log2(before + 1).astype(np.int64)]
        return np.log10(1 + weight / (1 - weight) * n / np.maximum(before, 1) / self.alone(after, self.total))

    def events(self, pair, before, after, held):
        """Held-out events by context frequency and by the ratio of the pair's estimate to the word's own, on a logarithmic scale."""
        chosen = (held > 0) & (before > 0)
        pair, before, after, held = pair[chosen], before[chosen], after[chosen], held[chosen]
        step = np.full(len(pair), _UNSEEN, np.int64)
        seen = pair > 0
        step[seen] = np.round(np.log2(pair[seen] / before[seen] / self.alone(after[seen], self.fitted)) * _STEPS)
        keys, at = np.unique(np.stack([np.log2(before + 1).astype(np.int64), step]), axis=1, return_inverse=True)
        return pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(np.bincount(at.ravel(), held, keys.shape[1]).astype(np.int64))], ["bucket", "step", "held"])


def context_weights(events: DataFrame, frequent: pa.RecordBatch, rounds: int) -> np.ndarray:
    """The weight of the pair's estimate, by how often the word before was seen (on a scale of powers of two).

    ``events`` and ``frequent`` are summaries of held-out events. Where none
    falls, the nearest weights serve.
    """
    rows = pa.concat_tables([events.groupBy("bucket", "step").agg(F.sum("held").alias("held")).toArrow().cast(frequent.schema),
                             pa.Table.from_batches([frequent])]).to_pandas()
    weights = np.full(_BUCKETS, 0.5)
    if len(rows):
        ratios = np.where(rows["step"] == _UNSEEN, 0, np.exp2(rows["step"] / _STEPS))
        bucket = rows["bucket"].to_numpy(np.int64)
        learned = mixture_weights(np.stack([ratios, np.ones(len(rows))], axis=1), rows["held"].to_numpy(), bucket, _BUCKETS, rounds)
        seen = np.unique(bucket)
        weights = np.interp(np.arange(_BUCKETS), seen, learned[seen, 0]).clip(0, 0.9999)
    weights[0] = 0
    return weights


_SUMS = "row bigint, known bigint, base double, more double"
_RANGE_SUMS = "texts bigint, size bigint, packed binary"


def sums_by_range(row: np.ndarray, known: np.ndarray, base: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    """Sums over all equal values of ``row``, packed into one output row per range of neighbouring texts."""
    rows, at = np.unique(row, return_inverse=True)
    texts, firsts = np.unique(rows // _RANGE, return_index=True)
    sums = np.stack([rows % _RANGE, *[np.bincount(at, w, len(rows)).astype(float).view(np.int64) for w in (known, base, more)]])
    parts = [sums[:, a:b] for a, b in zip(firsts, [*firsts[1:], len(rows)])]
    return pa.RecordBatch.from_arrays([pa.array(texts), pa.array([p.shape[1] for p in parts], pa.int64()), pa.array([_packed(*p) for p in parts], pa.binary())],
                                      ["texts", "size", "packed"])


def add_ranges(parts: DataFrame) -> DataFrame:
    """The sums of every text over all ``parts`` (see ``sums_by_range``), one row per text."""

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, _RANGE))
        for batch in batches:
            for size, packed in zip(batch.column("size").to_pylist(), batch.column("packed").to_pylist()):
                place, *values = _unpacked(packed, size, 4)
                sums[:, place] += np.stack(values).view(float)
        found = np.flatnonzero(sums.any(axis=0))
        known, base, more = sums[:, found]
        yield pa.RecordBatch.from_arrays([pa.array(key[0].as_py() * _RANGE + found), pa.array(known.astype(np.int64)), pa.array(base), pa.array(more)],
                                         ["row", "known", "base", "more"])

    return parts.groupBy("texts").applyInArrow(add, _SUMS)


def score_texts(docs: DataFrame, learned: Column, params: ModelParams = ModelParams()) -> DataFrame:
    """The log10 probability of every text of ``docs`` under a model of those for which ``learned`` holds.

    ``docs`` has ``doc_id`` and ``text``; other columns serve only ``learned``.
    It is read several times and must give its rows in the same order each
    time, as stored tables do. Words are runs of anything but ASCII white
    space, with A-Z in lower case; each text has one more token, its end.
    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (words by
    themselves, one added to each count) and ``score``. A null text counts as
    empty. Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    is_held = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(params.held_out)) == 0, F.lit(False))
    role = F.when(F.coalesce(learned, F.lit(False)), F.when(is_held, _HELD).otherwise(_FITTED)).otherwise(0)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"),
                           role.cast("bigint").alias("role"), F.col("doc_id").cast("bigint").alias("doc_id"))
    texts = numbered.drop("doc_id")
    vocabulary = stored(count_words(texts.filter("role > 0").select("text", (F.col("role") == _HELD).alias("is_held"))), "vocabulary")
    count = F.col("fitted") + F.col("held")
    total, fitted, distinct = vocabulary.agg(F.coalesce(F.sum(count), F.lit(0)), F.coalesce(F.sum("fitted"), F.lit(0)), F.count("*")).first()
    least = max(2, params.listed_share * total)
    listed = list_words(vocabulary, least)
    rare = vocabulary.filter((count < least) & (F.col("word") != END)).select(_hashed(F.col("word")).alias("number"), "fitted", count.alias("n"))
    model = Estimates(total, fitted, distinct, word_weight(vocabulary, params.rounds), np.zeros(_BUCKETS))

    words = spark.sparkContext.broadcast(listed)
    frequent = min(params.frequent, len(listed.counts))
    table = count_frequent_pairs(texts, listed.most_frequent(frequent))
    buckets = stored(bucket_pairs(texts, words, model, frequent, total // params.bucket_pairs + 1), "word-pairs")
    counts_after = rare.select("number", F.col("fitted").alias("after_fitted"), F.col("n").alias("after_n"))
    unlisted = stored(buckets.select(F.inline("unlisted")).join(counts_after, "number").drop("number"), "unlisted-pairs")

    def unlisted_events(batches):
        for batch in batches:
            p = {c: batch.column(c).to_numpy() for c in batch.schema.names}
            yield model.events(p["fitted"], p["before_fitted"], p["after_fitted"], p["role"] == _HELD)

    sides = [np.repeat(listed.fitted[:frequent], frequent), np.tile(listed.fitted[:frequent], frequent)]
    events = buckets.select(F.inline("events")).unionByName(unlisted.mapInArrow(unlisted_events, _EVENTS))
    weights = context_weights(events, model.events(table[0].ravel(), *sides, table[1].ravel()), params.rounds)
    model = replace(model, weights=weights)
    gains = spark.sparkContext.broadcast(model.gain(table.sum(axis=0), listed.counts[:frequent, None], listed.counts[None, :frequent]))

    def judge(batches):
        counts, gain = words.value.counts, gains.value
        base, single, rest = model.base(counts), np.log10(model.alone(counts, total)), model.rest(counts)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                numbers = words.value.place_listed(_words(text))
                before, after = numbers[:-1], numbers[1:]
                known = after[after >= 0]
                often = (np.minimum(before, after) >= 0) & (np.maximum(before, after) < frequent)
                score = single[known].sum() + rest[before[before >= 0]].sum() + gain[before[often], after[often]].sum()
                rows.append((len(after), len(known) - (counts[0] == 0), float(base[known].sum()), float(score)))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), *[pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)]],
                                             ["row", "doc_id", "n_tokens", "n_known", "base_score", "score"])

    def more(batches):
        for batch in batches:
            for size, packed in zip(*(c.to_pylist() for c in batch.columns)):
                p = _places(*_unpacked(packed, size), words.value)
                alone = (p["after"] < 0) & ~p["open"]
                seen = np.where(alone, p["after_n"], 0)
                score = np.where(alone, np.log10(model.alone(seen, total)), 0)
                score += np.where((p["before"] < 0) & ~p["copy"], model.rest(p["before_n"]), 0)
                score += np.where(p["open"] | p["copy"], 0, model.gain(p["n"], p["before_n"], p["after_n"]))
                yield sums_by_range(p["row"], seen > 0, np.where(alone, model.base(seen), 0), score)

    def unlisted_more(batches):
        for batch in batches:
            gain = model.gain(*(batch.column(c).to_numpy() for c in ("n", "before_n", "after_n")))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.zeros(len(gain), np.int64)), pa.array(np.zeros(len(gain))), pa.array(gain)],
                                             ["row", "known", "base", "more"])

    others = (add_ranges(buckets.select("size", "packed").mapInArrow(more, _RANGE_SUMS)).unionByName(unlisted.mapInArrow(unlisted_more, _SUMS))
              .groupBy("row").agg(*[F.sum(c).alias(c) for c in ("known", "base", "more")]))
    judged = numbered.mapInArrow(judge, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return judged.join(others, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        plus("base_score", "base").alias("base_score"), plus("score", "more").alias("score"))
