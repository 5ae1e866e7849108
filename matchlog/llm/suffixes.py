"""Repeated strings of a collection of texts, by merging the Burrows-Wheeler transforms of its shards.

Texts are read in words of several bytes, from every byte on. Each shard sorts
its own suffixes. The merged order starts as one shard after the other and is
refined in rounds: taking, in the present order, every suffix's preceding word
and grouping by it orders all suffixes by one word more. Only the shard that
comes next is kept for each place, as every shard's own order is known. Places
that stay in one group have that many words in common.
"""

from __future__ import annotations

import numpy as np

_LONGEST_WORD = 50
_SHARD = 1 << 17


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of every key among the distinct ones."""
    order = np.argsort(keys)
    placed = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], placed[1:] != placed[:-1]]))
    return ranks


def _word_codes(data: np.ndarray, room: np.ndarray, width: int) -> np.ndarray:
    """The rank of the ``width`` bytes from every position on; -1 where the text ends before."""
    known = min(width, 7)
    codes = np.zeros(len(data), np.int64)
    for i in range(known):
        codes[:len(data) - i] = codes[:len(data) - i] << 8 | data[i:]
    while True:
        whole = np.flatnonzero(room >= known)
        ranks = np.full(len(data), -1)
        ranks[whole] = _ranks(codes[whole])
        if known == width:
            return ranks
        step = min(known, width - known)
        whole = np.flatnonzero(room >= known + step)
        codes[whole] = ranks[whole] << 32 | ranks[whole + step]
        known += step


def _sorted_suffixes(codes: np.ndarray, width: int) -> np.ndarray:
    """The order of a shard's suffixes; every end of a text is smaller than all words, and different."""
    ends = codes < 0
    ranks = np.where(ends, np.cumsum(ends) - 1, codes + ends.sum())
    step = width
    while True:
        ahead = np.minimum(np.arange(len(codes)) + step, len(codes) - 1)
        ranks = _ranks(ranks << 32 | np.where(ends, 0, ranks[ahead]))
        if ranks.max() == len(ranks) - 1:
            return np.argsort(ranks)
        ends |= ends[ahead]
        step *= 2


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the positions at which a string of ``length`` bytes starts that also starts elsewhere in ``texts``."""
    width = next(w for w in range(min(length, _LONGEST_WORD), 0, -1) if length % w == 0)
    sizes = np.array([len(t) + 1 for t in texts])
    firsts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8)
    position = np.arange(len(data)) - np.repeat(firsts, sizes)
    codes = _word_codes(data, np.repeat(sizes, sizes) - 1 - position, width)
    before = np.where(position >= width, np.roll(codes, width), -1)

    shard = firsts // _SHARD
    edges = np.append(firsts[np.flatnonzero(np.diff(shard, prepend=-1))], len(data))
    suffixes = np.concatenate([a + _sorted_suffixes(codes[a:b], width) for a, b in zip(edges, edges[1:])])
    transform = before[suffixes]
    source = np.repeat(np.arange(len(edges) - 1, dtype=np.uint16), np.diff(edges))
    ends = np.add.reduceat(codes < 0, edges[:-1])
    of_ends, group = np.repeat(np.arange(len(ends), dtype=np.uint16), ends), np.zeros(len(data), np.int64)
    for _ in range(length // width):
        merged = np.empty_like(transform)
        merged[np.argsort(source, kind="stable")] = transform
        longer = np.flatnonzero(merged >= 0)
        keys = np.sort(merged[longer] << 32 | longer)
        taken = keys & 0xFFFFFFFF
        words, groups = keys >> 32, group[taken]
        is_new = np.concatenate([np.ones(len(of_ends) + 1, bool), (words[1:] != words[:-1]) | (groups[1:] != groups[:-1])])[:len(data)]
        source, group = np.concatenate([of_ends, source[taken]]), np.cumsum(is_new)
    alone = np.bincount(group)[group] < 2
    again = np.zeros(len(data), bool)
    again[suffixes] = ~alone[np.argsort(source, kind="stable")]
    return [np.flatnonzero(part) for part in np.split(again, firsts[1:])] if len(texts) else []
