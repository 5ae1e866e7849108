"""Removal of repeated passages against a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from matchlog.llm import repeated_text, suffixes
from matchlog.llm.repeated_text import RepeatParams, remove_repeats


def strings(text: bytes, length: int) -> list[bytes]:
    return [text[i:i + length] for i in range(len(text) - length + 1)]


def brute_force(texts: list[bytes], length: int) -> list[tuple[int, int, int, bytes]]:
    times, rows = Counter(s for t in texts for s in strings(t, length)), []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i, s in enumerate(strings(text, length)):
            if times[s] > 1:
                gone[i:i + length] = True
        rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(b for b, g in zip(text, gone) if not g)))
    return rows


def test_merged_transforms_find_all_repeats(monkeypatch):
    for seed in range(60):
        rng = random.Random(seed)
        monkeypatch.setattr(suffixes, "_SHARD", rng.choice([5, 20, 100, 10_000]))
        monkeypatch.setattr(suffixes, "_LONGEST_WORD", rng.choice([1, 2, 3, 50]))
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(1, 12))]
        length = rng.choice([1, 2, 3, 4, 6, 8, 12])
        times = Counter(s for t in texts for s in strings(t, length))
        assert [f.tolist() for f in suffixes.repeated_starts(texts, length)] == [[i for i, s in enumerate(strings(t, length)) if times[s] > 1] for t in texts]


def test_every_passage_has_one_anchor_in_texts_read_in_stretches(monkeypatch):
    rng, params, anchor_of = random.Random(1), RepeatParams(30), {}
    text = "".join(rng.choice("abcd") for _ in range(900)).encode()
    for stretch, given in ((1 << 19, text), (70, text), (70, text[100:]), (70, text + b"e" * 200 + text)):
        monkeypatch.setattr(repeated_text, "_STRETCH", stretch)
        hashes, starts, sizes, twice = repeated_text.anchors(given, params)
        assert starts[0] == 0 and starts[-1] + sizes[-1] == len(given) - 29 and (starts[1:] == starts[:-1] + sizes[:-1]).all()
        for start, anchor in zip(range(len(given)), np.repeat(hashes, sizes)):
            assert anchor_of.setdefault(given[start:start + 30], anchor) == anchor


@pytest.mark.parametrize("bucket_bytes", [60, 1 << 20])
def test_removed_passages_equal_brute_force(spark, bucket_bytes):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(5))
    shared = [" ".join(word() for _ in range(6)) for _ in range(3)]
    texts = [" ".join(rng.choice([word(), word(), word(), rng.choice(shared)]) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    texts += ["", None, "ab" * 40, "x" * 100, "x" * 100, texts[0], texts[0], "short", "short", "y" * 12, "z" * 13, "tail " + "ab" * 10]
    docs = spark.createDataFrame([(i % 70 or None, t, "clash", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, anchor string, t1 int").repartition(4)
    got = [tuple(r) for r in remove_repeats(docs, RepeatParams(12, bucket_bytes)).drop("doc_id").collect()]
    got = [(a, b, c, bytes(d)) for a, b, c, d in got]
    assert sorted(got) == sorted(brute_force([(t or "").encode() for t in texts], 12))


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
