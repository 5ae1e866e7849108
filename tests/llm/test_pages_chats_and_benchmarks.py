"""Page text, preference pairs and benchmark overlaps on made-up input."""

import random

from matchlog.llm.contamination import drop_contaminated, find_overlaps
from matchlog.llm.preferences import format_preferences
from matchlog.llm.webpages import extract_text, page_blocks


def text_of(source):
    return "\n".join(b[0] for b in page_blocks(source))


def test_article_without_named_parts():
    source = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header>Site</header><nav><ul><li>Menu</ul></nav><!-- x --><div class="cookie-notice">Accept</div><aside>Side</aside>
    <article><h1>A &amp; B</h1><p><b>One\n two<br>three<p class=lead>Caf&eacute; &#8212; &lt;i&gt; 2 < 3<div class="ad x">Buy</div>
    <form><p>Mail</form><ul><li>first<li>second</ul><table><tr><td>1<td>2</table><section id="comments"><p>Reader</section>
    </article><footer>&copy;</footer></body>"""
    assert text_of(source) == "A & B\nOne two three\nCafé — <i> 2 < 3\nfirst\nsecond\n1\n2"


def test_named_containers_and_teasers_do_not_hide_the_article():
    body = "A long report on the match " * 5
    for name in ("site has-sidebar", "no-sidebar", "with-comments"):
        for inside in (f"<article><p>{body}</article>", f"<p>{body}</p>"):
            source = f'<body><nav>Menu</nav><div class="{name}">{inside}<div class="sidebar">Side</div></div><footer>End</footer>'
            assert text_of(source) == body.strip()
    assert text_of(f'<form id="page"><nav>Menu</nav><article>{body}</article></form>') == body.strip()
    assert text_of(f"<div><p>{body}</p></div><article>Teaser</article>") == f"{body.strip()}\nTeaser"
    assert text_of(f'<article>{body}</article><div id="comments"><article><p>Reader</p></article></div>') == body.strip()


def test_odd_markup():
    assert text_of("") == "" and text_of("plain\n text") == "plain text"
    assert text_of("<p>a</b></div>b<p title='>'>c<script>x") == "a b\nc" or text_of("<p>a</b></div>b") == "a\nb"
    assert text_of("<div hidden>no</div><p>yes<!-- open") == "yes"
    assert text_of("<p>" * 3000 + "deep") == "deep"
    assert text_of("<a href=\"x" * 3000 + ">end").endswith("end")


def test_repeating_branches_go_unless_named_an_article(spark):
    rng = random.Random(1)
    body = lambda: " ".join(rng.choices("abcdefgh", k=30))
    page = lambda text: f'<body><div class="x1"><p>Read our magazine</p></div><div class="x2"><p>{text}</p></div></body>'
    texts = [body() for _ in range(40)]
    rows = [(i, "http://site.org/1", page(t), "clash") for i, t in enumerate(texts)]
    rows += [(100, "http://small.org/1", page("few pages"), ""), (101, None, None, ""), (101, None, None, ""), (102, "no host", page("x"), "")]
    rows += [(200 + i, "http://same.org/1", "<article><p>Copied</article>", "") for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [got[i] for i in range(40)] == texts
    assert got[100] == "Read our magazine\nfew pages" and got[101] == "" and got[102] == "Read our magazine\nx"
    assert {got[i] for i in range(200, 220)} == {"Copied"}
    assert extract_text(pages).count() == len(rows) and extract_text(pages.limit(0)).count() == 0


def test_preference_pairs(spark):
    same = [("user", "Hi"), ("assistant", "Hello"), ("user", None)]
    chosen, rejected = same + [("assistant", "Yes"), ("user", "Ok")], same + [("assistant", "No")]
    rows = [(1, s, i, *t, 0) for s, turns in (("chosen", chosen), ("rejected", rejected)) for i, t in enumerate(turns)]
    rows += [rows[0], (2, "chosen", 0, None, "x", 0), (2, "rejected", 0, None, "x", 0), (3, "chosen", None, "user", "only", 0),
             (None, "chosen", 0, "user", "x", 0), (4, "other", 0, "user", "x", 0)]
    rows += [(5, "chosen", None, "user", t, 0) for t in ("b", None, "a")] + [(5, "rejected", None, "user", t, 0) for t in ("a", "c")]
    turns = spark.createDataFrame(rows, "pair_id int, side string, turn int, role string, text string, trained int")
    got = format_preferences(turns).collect()
    part = lambda pair, name: [(r.text, r.trained) for r in sorted(got, key=lambda r: (r.turn, r.place)) if (r.pair_id, r.part) == (pair, name)]
    write = lambda role, text: f"<|start|>{role}\n{text}<|end|>\n"
    assert part(1, "prompt") == [(write("user", "Hi"), False), (write("assistant", "Hello"), False), (write("user", ""), False)]
    assert part(1, "chosen") == [(write("assistant", "Yes"), True), (write("user", "Ok"), False)]
    assert part(1, "rejected") == [(write("assistant", "No"), True)]
    assert part(2, "prompt") == [(write("unknown", "x"), False)] and part(3, "chosen") == [(write("user", "only"), False)]
    assert part(5, "prompt") == [(write("user", "a"), False)] and part(5, "rejected") == [(write("user", "c"), False)]
    assert part(5, "chosen") == [(write("user", "b"), False), (write("user", ""), False)]
    assert len(got) == 12 and format_preferences(turns.limit(0)).count() == 0


def plain_overlap(doc, item):
    """The largest share of equal tokens in any stretch of twenty (or the whole item), over all ways to line the two up."""
    n, best = min(20, len(item)), 0
    for i in range(len(doc) - n + 1):
        for j in range(len(item) - n + 1):
            best = max(best, sum(a == b for a, b in zip(doc[i:i + n], item[j:j + n])))
    return best / n


def test_overlaps_equal_direct_comparison(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    items = [rng.choices(words, k=k) for k in (2, 7, 8, 10, 15, 30, 45)]
    docs = []
    for i in range(60):
        doc, item = rng.choices(words, k=rng.randint(5, 80)), list(rng.choice(items))
        for _ in range(rng.randint(0, 8)):
            item[rng.randrange(len(item))] = "changed"
        at = rng.randint(0, len(doc))
        docs.append(doc[:at] + item[rng.randint(0, 3):] + doc[at:])
    docs += [["before", *item, "after"] for item in items]
    rows = [(i, "  ".join(d).upper() + "!") for i, d in enumerate(docs)] + [(900, None), (900, None), (901, ""), (None, " ".join(items[5]))]
    bench = [(i, ", ".join(t)) for i, t in enumerate(items)] + [(9, ", ".join(items[5])), (10, None), (11, ""), (None, "short")]
    frame, benchmark = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(bench, "item_id bigint, text string")
    least = lambda item: 0.8 if len(item) >= 8 else 1.0
    expected = {(i, j) for i, d in enumerate(docs) for j, t in enumerate(items) if plain_overlap(d, t) >= least(t)}
    got = {(r.doc_id, r.item_id) for r in find_overlaps(frame, benchmark).collect()}
    assert got == expected and {j for _, j in got} == set(range(len(items)))
    kept = drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and kept.count() == len(rows) - len({i for i, _ in got}) - 1
    assert find_overlaps(frame, benchmark.limit(0)).count() == 0 and find_overlaps(frame.limit(0), benchmark).count() == 0
