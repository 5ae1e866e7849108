"""Packing tokenized documents into sequences of a fixed length.

What fits together depends on lengths alone, and there are no more lengths
than a sequence has tokens. The plan is therefore made on the histogram of
lengths: first every pairing that provably belongs to some best packing is
fixed (dominance), then the rest is packed best-fit, longest first. Each
piece finds its place in the plan by its number among those of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlog.llm.storage import stored

END_ID = 0
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE stored in a tokenizers JSON file, for the faster tiktoken library.

    In such a vocabulary a token's id is its merge rank. Its 256 byte symbols
    are printable characters: bytes that print stand for themselves, the
    others are numbered from code point 256 on.
    """
    with open(path, encoding="utf-8") as f:
        stored_model = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    octet = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in stored_model["added_tokens"]}
    ranks = {bytes(octet[c] for c in token): i for token, i in stored_model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("stored", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document: its ids, then ``END_ID``.

    Only a document over ``capacity`` is cut; its first piece takes what full
    pieces leave over. ``task`` and ``nth`` number the pieces of each length.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]

    def cut(batches):
        encoding, task, seen = load_encoding(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array(encoding.encode(text or "", allowed_special="all") + [END_ID], "<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), task, seen[end - start]))
                    seen[end - start] += 1
                    start, end = end, end + capacity
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, nth bigint")


def dominant_sets(counts: np.ndarray, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fix sets of lengths that dominate all others with the same longest piece; ``counts`` keeps the rest.

    Yields (lengths, times). With room ``r`` beside a piece: if nothing fits,
    it stands alone. If a partner fills the room exactly, or the longest
    partner that fits is at least as long as any two that fit together and no
    three do, exchanging whatever else stands there for that partner never
    costs a sequence.
    """
    changed = True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while counts[length]:
                room = capacity - length
                counts[length] -= 1
                present = np.flatnonzero(counts[:room + 1])
                least = np.repeat(present[:3], np.minimum(counts[present[:3]], 3))[:3]
                longest = int(present[-1]) if len(present) else 0
                alone, one = not len(present), len(least) < 2 or least[:2].sum() > room
                two = len(least) < 3 or least.sum() > room
                best = alone or one or longest == room or two and longest >= _longest_pair(counts, present, room)
                counts[length] += 1
                if not best:
                    break
                found = (length,) if alone else (length, longest)
                times = counts[length] // 2 if longest == length else min(counts[x] for x in found)
                for x in found:
                    counts[x] -= times
                changed = True
                yield found, int(times)


def _longest_pair(counts: np.ndarray, present: np.ndarray, room: int) -> int:
    """The largest sum within ``room`` of two pieces whose lengths are ``present``."""
    best, low, high = 0, 0, len(present) - 1
    while low <= high:
        total = int(present[low] + present[high])
        if total > room or (low == high and counts[present[low]] < 2):
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first, times, per_sequence, sequence, offset).

    The pieces of ``length`` numbered from ``first`` on fill ``times``
    sequences from ``sequence`` on, ``per_sequence`` in each, beginning at
    ``offset``.
    """
    counts, rows, used, sequences = np.zeros(capacity + 1, np.int64), [], Counter(), 0
    for length, n in histogram.items():
        counts[length] = n

    def place(length, times, per_sequence, sequence, offset):
        rows.append((length, used[length], times, per_sequence, sequence, offset))
        used[length] += times * per_sequence

    for lengths, times in dominant_sets(counts, capacity):
        offset = 0
        for length in lengths:
            place(length, times, 1, sequences, offset)
            offset += length
        sequences += times
    rooms: dict[int, list[tuple[int, int]]] = {}

    def keep(room, sequence, times):
        if room and times:
            rooms.setdefault(room, []).append((sequence, times))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in rooms if r >= length) if left else ():
            while left and rooms[room]:
                sequence, times = rooms[room].pop()
                per = min(room // length, left)
                filled = min(times, left // per)
                place(length, filled, per, sequence, capacity - room)
                keep(room - per * length, sequence, filled)
                if times > filled:
                    rooms[room].append((sequence + filled, times - filled))
                left -= filled * per
            if not rooms[room]:
                del rooms[room]
            if not left:
                break
        while left:
            per = min(capacity // length, left)
            times = left // per
            place(length, times, per, sequences, 0)
            keep(capacity - per * length, sequences, times)
            sequences, left = sequences + times, left - times * per
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document's pieces and their places in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. A null or empty text is one piece that
    holds the end token. Repeated rows are packed as often as they come.
    ``tokenizer`` is a byte-level BPE file, by default ``byte_bpe_50k.json``
    in the folder that ``TOKENIZER_DIR`` names; executors read it too.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(tokenized_pieces(docs, tokenizer, capacity), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(by_task.select("length", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-numbers")
    totals = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(totals, capacity)
    starts = places[:, 0] * (1 << 44) + places[:, 1]

    def locate(batches):
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (5, 6))
            at = places[np.searchsorted(starts, length * (1 << 44) + number, "right") - 1]
            copy, slot = np.divmod(number - at[:, 1], at[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], batch.column(5), batch.column(3), pa.array(at[:, 4] + copy), pa.array(at[:, 5] + slot * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    numbered = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "piece", "start", "ids_crc32", "task", "length", (F.col("before") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(locate, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
