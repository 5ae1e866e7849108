"""Near-duplicate groups against a direct comparison of all fingerprints."""

import random

import xxhash

from matchlog.llm.components import connected_components
from matchlog.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates, text_fingerprint


def plain_fingerprint(text):
    """The fingerprint bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most four bits, by repeated sweeps over all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def texts():
    """Made-up texts with copies, near copies, odd white space and rows without words."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    near = []
    for i in range(60):
        changed = rng.choice(base).split(" ")
        changed[rng.randrange(400)] = "CHANGED"
        near.append("\t".join(changed))
    return base + near + base[:5] + ["", None, " \n", "One", "one two", "a b c d", "a b c d a b c d", "x\u00a0y z", "ÀB c"]


def test_groups_equal_direct_comparison(spark):
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)
    assert len(set(plain_groups(prints).values())) < len(rows)


def test_every_close_pair_is_linked_once(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(30):
            near = p
            for b in rng.sample(range(64), rng.randint(1, 6)):
                near ^= 1 << b
            prints.add(near)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint bigint"), 4).collect()
    found = [(r.high % 2**64, r.low % 2**64) for r in links]
    assert len(found) == len(set(found))
    expected = {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 4}
    assert {frozenset(x) for x in found} == expected


def test_index_is_never_broadcast(spark, tmp_path):
    # A stored table that looks small enough to broadcast, as it does before its entries are made.
    spark.range(1000).selectExpr("xxhash64(id) as fingerprint").write.parquet(str(tmp_path / "prints"))
    links = fingerprint_links(spark.read.parquet(str(tmp_path / "prints")), 4)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_long_paths_and_stars(spark):
    links = [(i + 1, i) for i in range(0, 40)] + [(i, 100) for i in range(101, 160)] + [(300, 200), (300, 250)]
    got = dict(connected_components(spark.createDataFrame(links, "high bigint, low bigint")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 250: 200, 300: 200}


def test_odd_rows_and_extra_columns(spark):
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (None, "a b c d e", "y"), (None, None, None), (3, "A b c d e", "z"), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    assert sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(docs).collect() if r.component_id is not None) == [
        (-1, 1), (-1, 4), (1, 1), (1, 1), (3, 1), (4, 4)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "None", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert text_fingerprint(None, 4) == 0
