"""Pages, addresses and vectors made up for the tests."""

import random

import numpy as np

from scoutlake.llm.html_text import extract_text, main_text
from scoutlake.llm.similar_vectors import similar_vectors
from scoutlake.llm.suffix_sort import eight_bytes, suffix_order
from scoutlake.llm.url_rules import judge_urls


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='ad'>buy</div><article><h1>A &amp; B</h1>"
            "<p>one <b>two</b>\n three<p>four<script>x='</p>'</script><div class=comments>me too</div></article><footer>f</footer>")
    assert main_text(page) == "A & B\none two three\nfour"
    assert main_text("") == "" and main_text("a < b &amp") == "a < b &" and main_text("<p>cut <a href='x") == "cut"


def test_templates_go_without_an_article_mark(spark):
    page = lambda i: f"<div><div>Our shop since 1990</div><div><p>Story number {i}</p></div></div>"
    rows = [(i, f"https://a.example/{i}", page(i), "x") for i in range(12)] + [(12, "https://b.example/", page(0), "x"), (13, None, None, None)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert got == {**{i: f"Story number {i}" for i in range(12)}, 12: "Our shop since 1990\nStory number 0", 13: ""}
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_story_outside_the_article_mark(spark):
    """Comments or teasers can be the only marked articles of a page."""
    page = lambda i: (f"<div><p>Story {i}</p></div><div>Our shop</div><article>Fine, number {i % 2}</article>" if i < 12 else
                      f"<main><div>Share it</div><p>Story {i}</p>{'<p>A quote</p>' if i % 4 == 0 else ''}</main>")
    rows = [(i, f"https://{'a' if i < 12 else 'b'}.example/{i}", page(i)) for i in range(60)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nFine, number {i % 2}" if i < 12 else f"Story {i}" + "\nA quote" * (i % 4 == 0) for i in range(60)}


def test_url_rules(spark):
    rnd = random.Random(1)
    hosts = ["a.com", "b.a.com", "x.b.a.com", "aa.com", "com", "org", "c.org", "A.Com"]
    paths = ["", "/", "/p", "/p/q", "/p/q/r", "/z"]
    rules = [("com", "/", "block"), ("a.com", "/p", "allow"), ("b.a.com", "", "block"), ("b.a.com", "/p/q", "allow"), ("org", "/z", "block")]
    urls = [f"https://{rnd.choice(hosts)}{rnd.choice(paths)}{rnd.choice(['', '?k=/p', '#://x'])}" for _ in range(300)] + [None, "", "no-scheme/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(4)
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
        assert got[i] == (host, path, rule, verdict)


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = [v.tolist() for v in np.concatenate((base, base[:10] + rng.normal(size=(10, 16)) * 0.1, base[0] + rng.normal(size=(30, 16)) * 0.25))]
    rows += [rows[3], [2 * x for x in rows[3]], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, class int").repartition(3)
    ok = [v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v) for v in rows]
    unit = np.array([np.array(v) / np.linalg.norm(v) if good else np.zeros(16) for v, good in zip(rows, ok)])
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for i, j in np.argwhere(near):
        group[group == max(group[i], group[j])] = min(group[i], group[j])
    want = [(i, int(near[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(rows))]
    assert sorted(tuple(r) for r in similar_vectors(table).collect()) == want
    assert similar_vectors(table.where("false")).collect() == []


def test_suffix_order():
    rng = np.random.default_rng(3)
    for size in [0, 1, 2, *rng.integers(3, 500, 60)]:
        text = rng.integers(97, 97 + int(rng.integers(1, 4)), size).astype(np.uint8)
        order = suffix_order(text, eight_bytes(text), 100) if size else []
        found = [text.tobytes()[i:i + 100] for i in order]
        assert sorted(order) == list(range(size)) and found == sorted(found)
