"""Removal of passages that occur more than once in a corpus.

A passage of the given length is found again wherever it starts. Every passage
holds an anchor, the least hash among its shorter strings, so equal passages
have the same one. Only the surroundings of anchors that occur twice can hold
repeats. They are grouped by anchor into buckets of bounded size, in each of
which the repeated strings come from merged Burrows-Wheeler transforms (see
``suffixes``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.llm.storage import broadcast_if_small, stored
from matchlog.llm.suffixes import repeated_starts

_STRETCH = 1 << 19
_ODD = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RepeatParams:
    """Strings of ``length`` bytes count as repeated if they start at two places.

    A bucket holds about ``bucket_bytes``. An anchor with more text around it
    than that is not sorted in one task; see ``count_strings``.
    """

    length: int = 400
    bucket_bytes: int = 1 << 20

    @property
    def anchor(self) -> int:
        return max(1, self.length // 3)


@lru_cache(maxsize=2)
def _powers(multiplier: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = _STRETCH + (1 << 16)
    up, down = (np.cumprod(np.full(size, m, np.uint64)) for m in (multiplier, pow(multiplier, -1, 1 << 64)))
    return up, down, np.random.default_rng(multiplier % 1000).integers(1, 1 << 63, 256, dtype=np.uint64)


def string_hashes(data: np.ndarray, length: int, multiplier: int = _ODD) -> np.ndarray:
    """A hash of the ``length`` bytes from every position on, as far as they fit."""
    up, down, values = _powers(multiplier)
    if len(data) < length:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[:len(data)])])
    hashes = (sums[length:] - sums[:-length]) * down[:len(data) - length + 1]
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _sliding(values: np.ndarray, width: int, least: np.ufunc, fill: int) -> np.ndarray:
    """``least`` (minimum or maximum) over every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, fill, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = least.accumulate(blocks, axis=1).ravel()
    back = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return least(back[:count], ahead[width - 1:width - 1 + count])


def anchors(text: bytes, params: RepeatParams) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with the same anchor: its hash, their first start, their number, and whether it occurs twice in ``text``.

    Every passage of the text belongs to one run. Long texts are read in
    stretches, which only cuts runs.
    """
    length, width = params.length, params.length - params.anchor + 1
    found, places = [], []
    for at in range(0, max(len(text) - length + 1, 0), _STRETCH):
        data = np.frombuffer(text, np.uint8)[at:at + _STRETCH + length - 1]
        hashes = string_hashes(data, params.anchor)
        least = _sliding(hashes, width, np.minimum, 2**64 - 1)
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        sizes = np.diff(starts, append=len(least))
        if sizes.max() > width:
            pieces = -(-sizes // width)
            first = np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(starts, pieces) + (np.arange(len(first)) - first) * width
            sizes = np.diff(starts, append=len(least))
        found.append((least[starts], starts + at, sizes))
        spread = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        chosen = np.flatnonzero(_sliding(spread, width, np.maximum, 0) == hashes)
        places.append((hashes[chosen], chosen + at))
    if not found:
        nothing = np.empty(0, np.int64)
        return nothing.astype(np.uint64), nothing, nothing, nothing.astype(bool)
    hashes, starts, sizes = (np.concatenate(c) for c in zip(*found))
    values, at = (np.concatenate(c) for c in zip(*places))
    values = np.sort(values[np.unique(at, return_index=True)[1]])
    return hashes, starts, sizes, np.isin(hashes, values[1:][values[1:] == values[:-1]])


def _text_key() -> list:
    """Two hashes that name a text, null and empty ones alike."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return [F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2")]


TEXT, CONTENT = ["t1", "t2"], ["c1", "c2"]


def scan(docs: DataFrame, params: RepeatParams) -> DataFrame:
    """``doc_id``, the key and ``n_bytes`` of every text with its ``runs`` (see ``anchors``)."""

    def find(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(3).to_pylist()]
            runs = [anchors(t, params) for t in texts]
            hashes, starts, sizes, twice = (np.concatenate(c) for c in zip(*runs)) if runs else [np.empty(0, np.int64)] * 4
            ends = np.cumsum([0, *[len(r[0]) for r in runs]]).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(hashes.astype(np.uint64).view(np.int64)), pa.array(starts), pa.array(sizes), pa.array(twice.astype(bool))],
                                                ["anchor", "start", "size", "twice"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(list(map(len, texts)), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), values)],
                                             ["doc_id", *TEXT, "n_bytes", "runs"])

    return docs.select(F.col("doc_id").cast("bigint"), *_text_key(), F.col("text").cast("binary")).mapInArrow(
        find, "doc_id bigint, t1 bigint, t2 bigint, n_bytes bigint, runs array<struct<anchor:bigint,start:bigint,size:bigint,twice:boolean>>")


def surroundings(docs: DataFrame, scanned: DataFrame, params: RepeatParams) -> DataFrame:
    """The text around every anchor that occurs twice: its ``anchor``, ``content`` and key, and where it lies.

    Of equal texts one is read, unless rows repeat its doc_id or have none.
    """
    runs = scanned.select(*TEXT, F.inline("runs"))
    repeated = stored(runs.groupBy("anchor").agg(F.min("t1").alias("a"), F.max("t1").alias("b"), F.max("twice").alias("twice"))
                      .filter("twice or a <> b").select("anchor"), "repeated-anchors")
    wanted = stored(runs.join(broadcast_if_small(repeated), "anchor").groupBy(*TEXT, "anchor", "start", "size").agg(F.lit(1))
                    .select(*TEXT, "anchor", "start", "size"), "wanted-runs")
    one_of_each = scanned.groupBy(*TEXT).agg(F.min("doc_id").alias("chosen_id"))
    chosen = stored(one_of_each.join(wanted.select(*TEXT).distinct(), TEXT), "wanted-texts")
    read = docs.select("doc_id", *_text_key(), F.col("text").cast("binary").alias("body")).join(broadcast_if_small(chosen), TEXT)
    texts = stored(read.filter(F.col("doc_id").eqNullSafe(F.col("chosen_id"))).select(*TEXT, "body"), "texts-to-search")
    content = F.substring("body", (F.col("start") + 1).cast("int"), (F.col("size") + params.length - 1).cast("int"))
    return texts.join(wanted, TEXT).select("anchor", *TEXT, "start", "size", content.alias("content")).select(
        "*", F.xxhash64("content").alias("c1"), F.xxhash64(F.lit(1), "content").alias("c2"))


def _runs(keys: list, starts: list[np.ndarray]) -> Iterator[tuple]:
    """(key..., first start, last start) of every run of neighbouring starts."""
    for key, at in zip(keys, starts):
        if len(at):
            cuts = np.flatnonzero(np.diff(at) > 1)
            for a, b in zip([at[0], *at[cuts + 1]], [*at[cuts], at[-1]]):
                yield *key, int(a), int(b)


_FOUND = pa.schema([(c, pa.int64()) for c in (*CONTENT, "first", "last")])


def _batch(rows: list[tuple]) -> pa.Table:
    return pa.table([list(c) for c in zip(*rows)] or [[]] * 4, schema=_FOUND)


def merge_buckets(contents: DataFrame, params: RepeatParams) -> DataFrame:
    """Runs of repeated strings within each ``bucket`` of different contents: key, ``first`` and ``last`` start."""

    def search(table: pa.Table) -> pa.Table:
        keys = list(zip(table.column("c1").to_pylist(), table.column("c2").to_pylist()))
        return _batch(list(_runs(keys, repeated_starts(table.column("content").to_pylist(), params.length))))

    return contents.select("bucket", *CONTENT, "content").groupBy("bucket").applyInArrow(search, "c1 bigint, c2 bigint, first bigint, last bigint")


def count_strings(contents: DataFrame, params: RepeatParams) -> DataFrame:
    """The same for anchors with too much text around them for one bucket, such as the edge of a passage that very many texts share.

    Their strings are counted one by one, by two hashes of the whole string,
    so that no task gets all of an anchor's text.
    """

    def strings(batches):
        for batch in batches:
            for c1, c2, content in zip(*[c.to_pylist() for c in batch.columns]):
                data = np.frombuffer(content, np.uint8)
                hashes = [string_hashes(data, params.length, m).view(np.int64) for m in (_ODD, 0xBF58476D1CE4E5B9)]
                count = len(hashes[0])
                yield pa.RecordBatch.from_arrays([pa.array(h) for h in (*hashes, np.full(count, c1), np.full(count, c2), np.arange(count))],
                                                 ["s1", "s2", *CONTENT, "first"])

    found = stored(contents.select(*CONTENT, "content").mapInArrow(strings, "s1 bigint, s2 bigint, c1 bigint, c2 bigint, first bigint"), "strings")
    again = found.groupBy("s1", "s2").count().filter("count > 1").select("s1", "s2")
    return found.join(again, ["s1", "s2"]).select(*CONTENT, "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame, scanned: DataFrame, params: RepeatParams) -> DataFrame:
    """Per text key, the ``spans`` (first and last start) of its repeated strings; texts that occur twice are not looked at here."""
    around = stored(surroundings(docs, scanned, params), "surroundings")
    contents = stored(around.groupBy("anchor", *CONTENT).agg(F.count("*").alias("times"), F.first("content").alias("content")), "contents")
    sizes = stored(contents.groupBy("anchor").agg(F.sum(F.length("content")).alias("bytes")), "anchor-sizes")
    large = sizes.filter(F.col("bytes") > params.bucket_bytes).select("anchor")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    rest = contents.join(large, "anchor", "left_anti").withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(total // params.bucket_bytes + 1)))
    found = merge_buckets(rest, params).unionByName(count_strings(contents.join(large, "anchor", "left_semi"), params))
    copied = around.join(contents.filter("times > 1").select(*CONTENT), CONTENT, "left_semi").select(
        *TEXT, F.col("start").alias("first"), (F.col("start") + F.col("size") - 1).alias("last"))
    placed = around.select(*TEXT, *CONTENT, "start").join(stored(found, "repeated-strings"), CONTENT).select(
        *TEXT, (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return copied.unionByName(placed).groupBy(*TEXT).agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, params: RepeatParams = RepeatParams()) -> DataFrame:
    """Every text without the passages that occur more than once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A byte
    goes if any string of ``params.length`` bytes that covers it also starts
    anywhere else, in the same text or another; all occurrences go. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the remaining UTF-8 bytes), one row per input row. A null text
    is empty. Repeated rows are repeats of each other. Texts shorter than the
    length stay whole. An empty table gives an empty result.

    Characters of several bytes may lose some of them at the edge of a run.
    """
    scanned = stored(scan(docs, params), "anchors")
    copies = scanned.filter(F.col("n_bytes") >= params.length).groupBy(*TEXT).count().filter("count > 1").select(*TEXT, F.lit(True).alias("copied"))
    spans = repeated_spans(docs, scanned, params)
    verdicts = stored(spans.join(copies, TEXT, "full").select(*TEXT, "copied", F.when(F.col("copied").isNull(), F.col("spans")).alias("spans")), "verdicts")
    listed = verdicts.agg(F.sum(1 + F.coalesce(F.size("spans"), F.lit(0)))).first()[0] or 0

    def cut(batches):
        for batch in batches:
            rows = []
            for text, copied, spans in zip(*[c.to_pylist() for c in batch.columns[1:]]):
                text = text or b""
                edges = []
                for span in sorted((s["first"], s["last"]) for s in spans or []):
                    if edges and span[0] <= edges[-1][1]:
                        edges[-1][1] = max(edges[-1][1], span[1] + params.length)
                    else:
                        edges.append([span[0], span[1] + params.length])
                if copied:
                    edges = [[0, len(text)]]
                kept = b"".join(text[a:b] for a, b in zip([0, *[e[1] for e in edges]], [*[e[0] for e in edges], len(text)]))
                rows.append((len(text), len(text) - len(kept), len(edges), kept))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select("doc_id", "text", *_text_key()).join(F.broadcast(verdicts) if listed <= 2_000_000 else verdicts, TEXT, "left")
    return rows.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), "copied", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
