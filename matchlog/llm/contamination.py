"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive tokens; the positions it leaves out
may differ. Texts that share a seed's hash are lined up there and compared
token by token. The two masks hit every stretch of twenty tokens with up to
four substitutions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlog.llm.columns import let
from matchlog.llm.storage import broadcast_if_small, stored


@dataclass(frozen=True)
class OverlapParams:
    """An overlap is a stretch of ``stretch`` tokens, or a whole shorter item, with a share ``equal`` of them the same.

    Items shorter than a stretch also use ``short_mask``, which hits wherever
    the others miss one. Items under ``exact_below`` tokens only match word
    for word.
    """

    masks: tuple[str, ...] = ("110111", "1101011")
    short_mask: str = "11100101"
    stretch: int = 20
    equal: float = 0.8
    exact_below: int = 8


def token_hashes(text: Column) -> Column:
    """Hashes of the runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _seeds(tokens: Column, masks: Sequence[str]) -> Column:
    """Every seed of a token array: its hash (which covers the mask) and the position where it starts."""

    def of(mask: str):
        used = [i for i, c in enumerate(mask) if c == "1"]

        def seeds(t):
            starts = F.when(F.size(t) >= len(mask), F.sequence(F.lit(0), F.size(t) - len(mask))).otherwise(F.array().cast("array<int>"))
            return F.transform(starts, lambda i: F.struct(
                F.xxhash64(F.lit(mask), *[F.get(t, i + j) for j in used]).alias("seed"), i.alias("at")))

        return seeds

    return let(tokens, lambda t: F.concat(*[of(m)(t) for m in masks]))


def _masks_by_size(items: DataFrame, params: OverlapParams) -> list[tuple[Column, list[str]]]:
    """Which items use which masks, for the sizes there are."""
    size = F.size("item_tokens")
    is_short = (size >= params.exact_below) & (size < params.stretch)
    short, tiny = items.agg(F.coalesce(F.bool_or(is_short), F.lit(False)), F.collect_set(F.when(size < params.exact_below, size))).first()
    groups = [(size >= params.exact_below, list(params.masks))]
    return groups + [(is_short, [params.short_mask])] * short + [(size == n, ["1" * n]) for n in sorted(tiny)]


def _longest_match(doc: Column, item: Column, shift: Column, params: OverlapParams) -> Column:
    """Most equal tokens in any stretch of ``item`` lined up with ``doc`` at ``shift``, as a share of the stretch."""
    need = F.least(F.lit(params.stretch), F.size(item))
    first, last = F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size(doc) - shift) - 1
    same = F.transform(F.sequence(first, last), lambda j: (F.get(item, j) == F.get(doc, j + shift)).cast("int"))

    def best(s):
        starts = F.sequence(F.lit(0), F.size(s) - need)
        return F.array_max(F.transform(starts, lambda i: F.aggregate(F.slice(s, i + 1, need), F.lit(0), lambda a, x: a + x))) / need

    return let(same, lambda s: F.when(F.size(s) >= need, best(s)).otherwise(0.0))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, params: OverlapParams = OverlapParams()) -> DataFrame:
    """Documents that hold benchmark text: ``doc_id``, ``item_id`` and ``equal_share`` of the best stretch.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. One row per document and item;
    items with the same text go under their smallest id. Null texts and those
    without a letter or digit match nothing, and neither do rows without
    doc_id, as results name documents by it. Documents without an overlap are
    not returned.
    """
    items = stored(benchmark.filter("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
                   .select("item_id", F.xxhash64("text").alias("item"), token_hashes(F.col("text")).alias("item_tokens"))
                   .filter(F.size("item_tokens") > 0), "items")
    groups = _masks_by_size(items, params)
    of_items = F.concat(*[F.when(uses, _seeds(F.col("item_tokens"), masks)).otherwise(F.array()) for uses, masks in groups])
    index = stored(items.select("item", F.explode(of_items).alias("s")).select("item", "s.seed", F.col("s.at").alias("item_at")), "item-seeds")
    masks = [m for _, some in groups for m in some]
    seeds = (docs.filter("doc_id is not null").select("doc_id", F.explode(_seeds(token_hashes(F.col("text")), masks)).alias("s"))
             .select("doc_id", "s.seed", "s.at"))
    hits = stored(seeds.join(broadcast_if_small(index), "seed")
                  .select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "seed-hits")
    lined_up = docs.select("doc_id", "text").join(broadcast_if_small(hits), "doc_id").join(items, "item")
    checked = lined_up.select("doc_id", "item_id", let(token_hashes(F.col("text")), lambda t: _longest_match(
        t, F.col("item_tokens"), F.col("shift"), params)).alias("equal_share"))
    return checked.filter(F.col("equal_share") >= params.equal).groupBy("doc_id", "item_id").agg(F.max("equal_share").alias("equal_share"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, params: OverlapParams = OverlapParams()) -> DataFrame:
    """``docs`` without the documents that hold benchmark text.

    Documents are judged by their text alone, so rows without doc_id are
    judged too, and of rows that share a doc_id only those with such text go.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = stored(find_overlaps(texts, benchmark, params).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), F.xxhash64(docs["text"]) == found["doc_id"], "left_anti")
