"""Main text of pages, verdicts on addresses, and exact nearest vectors."""

from __future__ import annotations

import math
import random

from courtlake.llm.extraction import extract, main_text
from courtlake.llm.hosts import judge
from courtlake.llm.topk import nearest

RULES = (("allow", "org", "/"), ("block", "a.org", "/x/"), ("block", "com", "/de/"))
ARTICLE = "".join(f"<p>Paragraph {i} has some <b>plain\n text</b> and &lt;more&gt; of it.</p>" for i in range(6))


def test_main_text():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
      <header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies, a long notice that goes on and on and on.</p></div>
      <div id="page"><div class="content"><h1>Title &amp; more</h1>{ARTICLE}<ul><li>one<li>two</ul></div>
      <div class="sidebar"><p>Other news of today and yesterday</p></div>
      <section id="comments"><p>{"First! " * 200}</p></section></div>
      <form><label>Mail</label></form><script>var t = "</p>";</script><footer>&copy; us</footer></body></html>"""
    paragraphs = [f"Paragraph {i} has some plain text and <more> of it." for i in range(6)]
    assert main_text(page).split("\n") == ["Title & more", *paragraphs, "one", "two"]


def test_main_text_of_broken_markup():
    assert main_text("<body><article><h1>A</h1><p><b>one<br><p>two &euro;<p>three</article><footer>f</footer>") == "A\none\ntwo €\nthree"
    sections = "".join(f"<section>{ARTICLE}</section>" for _ in range(3))
    assert len(main_text(f"<body><article>{sections}</article></body>").split("\n")) == 18
    assert main_text("just  text") == "just text"
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_beside_unmarked_links():
    """Without an article or main element, a block of links stays out at every level above it."""
    links = "".join(f"<li><a href=/{i}>Other page number {i}</a></li>" for i in range(12))
    page = f"<html><body><div><div>{ARTICLE}</div><div><ul>{links}</ul></div></div></body></html>"
    assert main_text(page).split("\n") == [f"Paragraph {i} has some plain text and <more> of it." for i in range(6)]


def test_main_text_keeps_titles_short_sections_and_ordinary_class_names():
    paragraphs = [f"Paragraph {i} has some plain text and <more> of it." for i in range(6)]
    assert main_text(f"<body><main><h1>Title</h1><div>{ARTICLE}</div></main></body>").split("\n") == ["Title", *paragraphs]
    last = "<div><h2>Last</h2><p>A short end.</p></div>"
    assert main_text(f"<body><div>{ARTICLE}</div>{last}</body>").split("\n") == [*paragraphs, "Last", "A short end."]
    share = '<div class="market-share"><p>Half of the market.</p></div><div class="share-buttons"><p>Tell your friends</p></div>'
    assert main_text(f"<body><div>{ARTICLE}{share}</div></body>").split("\n") == [*paragraphs, "Half of the market."]


def test_main_text_between_unmarked_links():
    paragraphs = [f"Paragraph {i} has some plain text and <more> of it." for i in range(6)]
    links = "".join(f"<li><a href=/{i}>Other page number {i}</a></li>" for i in range(12))
    page = f"<body><div><div>{ARTICLE}</div><ul>{links}</ul><div>{ARTICLE}</div></div></body>"
    assert main_text(page).split("\n") == paragraphs * 2
    cited = '<p><a href="/a">One source</a> and <a href="/b">another</a></p>'
    assert main_text(f"<body><article>{ARTICLE}{cited}</article></body>").split("\n") == [*paragraphs, "One source and another"]


def test_extract_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>x</p>"), (3, "u", "<p>x</p>"), (None, "u", "<nav>m</nav>")]
    found = extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((row.text, row.n_chars) for row in found) == [("", 0)] * 3 + [("x", 1)] * 2


def test_judge(spark):
    bad = [(i, f"http://BAD.shop.net/{i}?q", None) for i in range(60)]
    good = [(100 + i, f"https://h{i % 6}.fine.net/{i}#x", None) for i in range(120)]
    odd = [(300, None, 1), (301, "no address", 1), (302, "x://b.a.org/x/1", 1), (303, "x://A.org/y?/x/", 1), (304, "x://w.com/de/", 1), (305, "x://a.org", 1), (306, "x://new.shop.net/", 1)]
    pages = spark.createDataFrame([*bad, *good, *odd, bad[0]], "page_id bigint, url string, bad int")
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(90)], "page_id bigint, bad int")
    found = {row.page_id: row for row in judge(pages, labels, RULES).collect()}
    assert {found[i].verdict for i in range(60)} == {"block"} and {found[100 + i].verdict for i in range(120)} == {"allow"}
    assert (found[0].host, found[0].path) == ("bad.shop.net", "/0")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (300, 301, 305)] == [("", "", None), ("", "", None), ("a.org", "", None)]
    assert [(found[i].rule, found[i].verdict) for i in (302, 303, 304)] == [("a.org/x/", "block"), ("org/", "allow"), ("com/de/", "block")]
    assert 0.1 < found[306].bad_rate < found[0].bad_rate
    unlabelled = judge(pages, labels.limit(0), ()).collect()
    assert {row.verdict for row in unlabelled} == {"allow"} and len(unlabelled) == 188


def test_nearest_vectors(spark):
    dice = random.Random(4)
    centres = [[dice.gauss(0, 0.3) for _ in range(24)] for _ in range(5)]
    vectors = [(i, [x + dice.gauss(0, 0.05) for x in centres[i % 5]]) for i in range(400)]
    vectors += [(i, vectors[7][1]) for i in range(400, 460)]
    vectors[100] = (100, vectors[7][1])
    odd = [(500, None), (501, []), (502, [1.0, None]), (550, [math.nan] * 24), (None, [1.0] * 24), (600, [1.0, 2.0]), (601, [3.0, 4.0]), (650, [1e30] * 24)]
    rows = spark.createDataFrame([*vectors, *odd], "vec_id bigint, embedding array<double>").repartition(5)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in [*vectors, (600, [1.0, 2.0]), (601, [3.0, 4.0]), (650, [1e30] * 24)]}
    expected = set()
    for i in (i for i in whole if i % 50 == 0 and i != 650):
        scores = [(-sum(a * b for a, b in zip(whole[i], v, strict=True)), j) for j, v in whole.items() if j not in (i, 650) and len(v) == len(whole[i])]
        expected |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:5])}
    found = {tuple(row) for row in nearest(rows.filter("vec_id is null or vec_id != 650")).collect()}
    assert found == expected
    assert nearest(rows.limit(0)).collect() == []


def test_nearest_vectors_of_repeated_queries(spark):
    """A query that stands in several rows has each of its neighbours once."""
    vectors = [(i, [float(i), 1.0]) for i in range(1, 12)]
    rows = spark.createDataFrame([*vectors, (50, [1.0, 0.0]), (50, [1.0, 0.0])], "vec_id bigint, embedding array<double>")
    found = sorted(tuple(row) for row in nearest(rows).collect())
    assert found == [(50, rank, 12 - rank, 256 * 256 * (12 - rank)) for rank in range(1, 6)]
