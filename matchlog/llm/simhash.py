"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most four bits, cut into three
segments, agree in at least one segment up to a single bit. Each segment is
therefore indexed once per bit with that bit left out; fingerprints sharing
such an entry are compared in full.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlog.llm.components import connected_components
from matchlog.llm.storage import broadcast_if_small, stored

BITS = 64
HASH_SEED = 42
_COUNT_CHUNK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of UTF-8 ``text`` as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z in lower
    case. A bit is set if more than half of all shingle hashes have it,
    repeats counted. A text shorter than a shingle is one shingle; a text
    without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1]
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends[shingle_words - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _COUNT_CHUNK):
        octets = hashes[at:at + _COUNT_CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a bigint) of every row of ``docs``."""

    def compute(batches):
        for batch in batches:
            values = np.array([text_fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the fewest segments of which one always differs by at most one bit."""
    count = max_distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _segment(bits: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))


def fingerprint_links(distinct_prints: DataFrame, max_distance: int) -> DataFrame:
    """All pairs ``high > low`` of distinct ``fingerprint`` values at most ``max_distance`` bits apart, once each.

    An entry is a segment without one of its bits, and the number of that
    bit. A pair may share several entries; it is taken from the first
    segment that fits, at the bit in which the two differ there (the lowest
    one if they are equal), so pairs need no later de-duplication.

    The index has an entry per bit of every fingerprint, far more than the
    size that Spark expects from the table behind it. It is therefore always
    joined by a shuffle, never broadcast.
    """
    segments = _segments(max_distance)
    entries = F.array(*[
        F.struct(F.lit(low + i).alias("bit"),
                 _segment(F.col("fingerprint"), low, width).bitwiseAND(F.lit(~(1 << i)).cast("bigint")).alias("rest"))
        for low, width in segments for i in range(width)])
    index = distinct_prints.select("fingerprint", F.explode(entries).alias("e")).select("fingerprint", "e.bit", "e.rest")
    a, b = index.alias("a"), index.alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    chosen = F.lit(None).cast("int")
    for low, width in reversed(segments):
        part = _segment(apart, low, width)
        first = F.when(part == 0, F.lit(low)).otherwise(F.bit_count(part - 1) + low)
        chosen = F.when(F.bit_count(part) <= 1, first).otherwise(chosen)
    near = ((F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
            & (F.col("a.fingerprint") > F.col("b.fingerprint"))
            & (F.bit_count(apart) <= max_distance) & (F.col("a.bit") == chosen))
    return a.join(b.hint("merge"), near).select(F.col("a.fingerprint").alias("high"), F.col("b.fingerprint").alias("low"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest doc_id that is reachable over links of at
    most ``max_distance`` bits.

    Copies collapse into one fingerprint before any pair is formed, and a
    fingerprint has a bounded number of neighbours, so a large group of
    copies costs no more pairs than a small one. A null text counts as
    empty. Texts without words share fingerprint zero. Rows without doc_id
    take part, but never name a group; a group of only such rows has a null
    component_id. Repeated rows are returned as often as they come. An empty
    table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = stored(connected_components(fingerprint_links(first, max_distance)), "components")
    linked = first.join(groups, first["fingerprint"] == groups["node"]).select("fingerprint", "first_id", "component")
    named = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_linked = groups.join(named, "component").select(F.col("node").alias("fingerprint"), "component_id")
    of_print = stored(first.join(of_linked, "fingerprint", "left")
                      .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Of rows repeating that doc_id, one stays. Rows without doc_id can't be
    told apart by a key and stay as they are.
    """
    groups = stored(near_duplicates(docs, shingle_words, max_distance), "near-duplicates")
    others = stored(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "later-copies")
    repeated = stored(groups.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    kept = docs.join(broadcast_if_small(others), docs["doc_id"] == others["doc_id"], "left_anti")
    if repeated.isEmpty():
        return kept
    is_repeated = kept["doc_id"] == repeated["doc_id"]
    once = kept.join(broadcast_if_small(repeated), is_repeated, "left_semi").dropDuplicates(["doc_id"])
    return kept.join(broadcast_if_small(repeated), is_repeated, "left_anti").unionByName(once)
