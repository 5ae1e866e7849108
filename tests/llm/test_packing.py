"""Packed sequences: complete, free of overlaps, few, and with the tokenizer's own ids."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from matchlog.llm.packing import pack, plan


def test_plan_places_every_piece_without_overlap():
    rng = random.Random(2)
    for capacity, most in ((10, 12), (64, 400), (2048, 3000)):
        for _ in range(5):
            lengths = [min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(rng.randint(1, most))]
            counts, filled = Counter(lengths), defaultdict(list)
            numbers = defaultdict(set)
            for length, first, times, per, sequence, offset in plan(counts, capacity).tolist():
                for k in range(times * per):
                    assert first + k not in numbers[length]
                    numbers[length].add(first + k)
                    filled[sequence + k // per].append((offset + k % per * length, length))
            assert {x: set(range(n)) for x, n in counts.items()} == dict(numbers)
            for pieces in filled.values():
                end = 0
                for offset, length in sorted(pieces):
                    assert offset == end
                    end += length
                assert end <= capacity
            assert len(filled) <= -(-sum(lengths) // capacity) * 11 / 9 + 1


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying every place."""
    best = len(lengths)

    def place(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= rest[0] and room not in rooms[:i]:
                place(rest[1:], rooms[:i] + [room - rest[0]] + rooms[i + 1:])
        place(rest[1:], rooms + [capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_plan_is_close_to_the_fewest_sequences():
    rng = random.Random(4)
    extra = 0
    for _ in range(150):
        lengths = [rng.randint(2, 20) for _ in range(9)]
        got = plan(Counter(lengths), 20)
        used = max(s + t for _, _, t, _, s, _ in got.tolist())
        extra += used - fewest(lengths, 20)
    assert 0 <= extra <= 3


def test_ids_and_order(spark):
    rng = random.Random(8)
    texts = [None, "", "Hello  world\n", "ünï 漢字 😀", "<|endoftext|> a", "x" * 9000, " ".join(str(rng.random()) for _ in range(4000))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(1, "", 5)], "doc_id bigint, text string, length int")
    rows = pack(docs).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i})
        assert [p[0] for p in pieces] == list(range(-(-len(ids) // 2048)))
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 2048 for p in pieces[1:])
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for _, s, n, c in pieces)
    assert len(rows) == len({(r.sequence_id, r.offset) for r in rows})
    assert pack(docs.limit(0)).count() == 0
