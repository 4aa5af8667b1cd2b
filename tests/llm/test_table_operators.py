"""Mixing, sharding, URL filters, page text and vectors on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.html import extract_pages, main_text
from strata.llm.mixing import Schedule, fill_targets, mix_sources
from strata.llm.sharding import shard_by_bytes
from strata.llm.urls import host_reputation, judge_urls
from strata.llm.vectors import _deal, link_vectors

FLAT = [Schedule(((0, 5), (1, 5))), Schedule(((0, 2), (1, 2)))]


def test_targets_share_what_capped_sources_leave():
    assert fill_targets([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert fill_targets([0, 0], [1, 1], 3) == [0, 0]
    assert fill_targets([], [], 3) == []


def test_mix_meets_targets_and_orders_by_schedule(spark):
    rows = [(i, "ab"[i % 2] if i % 10 else None, i % 7, "x", 1.0) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, name string, target double")
    plans = [Schedule(((0, 2), (1, 0))), Schedule(((0, 0), (1, 2)))]
    mix = lambda rows: mix_sources(rows, F.col("size"), plans).select("doc_id", "source", "mix.*").toPandas()
    mixed = mix(docs)
    assert len(mixed) == 2000
    mixed["taken"] = mixed["size"] * mixed["positions"].map(len)
    sums = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (abs(sums["taken"] - sums["target"]) <= 3).all()
    assert mixed["positions"].map(len).max() <= 3
    times = {s: np.mean(np.concatenate(list(g))) for s, g in mixed[mixed["source"].notna()].groupby("source")["positions"]}
    assert times["a"] == pytest.approx(1 / 3, abs=0.05) and times["b"] == pytest.approx(2 / 3, abs=0.05)
    again = mix(docs.repartition(7))
    assert again.sort_values("doc_id")["positions"].map(tuple).tolist() == mixed.sort_values("doc_id")["positions"].map(tuple).tolist()
    assert mix_sources(docs.limit(0), F.col("size"), FLAT).count() == 0


def test_mix_takes_each_source_up_to_half_a_document_from_its_target(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "abc"[int(s)], int(n)) for i, (s, n) in enumerate(zip(rng.choice(3, 5000, p=[0.8, 0.15, 0.05]), rng.integers(0, 50, 5000)))]
    docs = spark.createDataFrame(rows + [(None, "a", 9), (3, "b", 9)], "doc_id long, source string, size int")
    mixed = mix_sources(docs, F.col("size"), FLAT).select("*", "mix.positions", "mix.target").toPandas()
    taken = (mixed["size"] * mixed["positions"].map(len)).groupby(mixed["source"]).sum()
    wanted = fill_targets([sum(n for _, s, n in rows if s == x) + 9 * (x != "c") for x in "abc"], [5, 2, 5], 3)
    assert (abs(taken - wanted) <= 25).all()
    uses = mixed.groupby("source")["positions"].agg(lambda p: p.map(len).max() - p[mixed["size"] > 0].map(len).min())
    assert uses.max() <= 1


def test_shards_are_even_and_gapless_with_a_large_group(spark):
    rows = [(i, None if i % 9 == 0 else "copy" if i % 3 == 0 else f"text {i}", 10 + i % 5, "s") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int, start string")
    for piece in (1 << 30, 500):
        placed = shard_by_bytes(docs, 8, F.col("size"), piece_bytes=piece).toPandas()
        assert sorted(placed["doc_id"]) == list(range(4000))
        assert placed.groupby("shard")["size"].sum().between(5900, 6100).all()
        assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    assert shard_by_bytes(docs.limit(0), 8, F.col("size")).count() == 0
    assert shard_by_bytes(docs, 1, F.col("size")).agg(F.max("shard"), F.max("slot")).first() == (0, 3999)


def test_urls_follow_the_longest_rule_then_the_host(spark):
    urls = [
        ("http://A.net/x", "a.net", "/x", "net/", "block"), ("http://www.example.net/en/1?q", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://notexample.org", "notexample.org", "", None, "allow"), (None, "", "", None, "allow"), ("no scheme/fr/", "", "", None, "allow"),
        ("http://spam.biz/1", "spam.biz", "/1", None, "block"), ("http://fine.biz/1", "fine.biz", "/1", None, "allow"),
    ]
    rows = [(i, u[0], None, "old") for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://{'spam' if i % 2 else 'fine'}.biz/{i}", i % 2 == 1, "old") for i in range(200)]
    judged = judge_urls(spark.createDataFrame(rows, "id long, url string, bad boolean, host string"), ["net/"], ["example.net/en/"])
    got = {r["id"]: r for r in judged.collect()}
    assert len(got) == len(rows)
    for i, (_, *expected) in enumerate(urls):
        assert [got[i][c] for c in ("host", "path", "rule", "verdict")] == expected
    assert host_reputation(spark.createDataFrame([], "host string, bad boolean")).count() == 0


def test_sites_below_a_long_suffix_are_apart(spark):
    rows = [(f"http://www.bad.co.uk/{i}", True) for i in range(40)] + [(f"http://a{i % 8}.good.co.uk/{i}", False) for i in range(40)]
    pages = spark.createDataFrame([*rows, ("http://new.good.co.uk/", None)], "url string, bad boolean")
    new = lambda **more: judge_urls(pages, ["x/"], [], **more).where("host = 'new.good.co.uk'").first()["bad_rate"]
    assert new(long_suffixes=["co.uk"]) < 0.2 < new()


PAGE = """<html><head><title>T &amp; t</title><script>var a="<p>no</p>";</script></head><body><header>Top</header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
<{tag}><h2>Head&shy;line</h2><p><b>First  part<br>of <a href=x>it</a>.<p>Second &lt;part&gt; with many more words to read in it.
<ul><li>one<li>two</ul></{tag}><aside>See also</aside><section id=comments><p>{comment}</p></section><footer>&copy; all</footer>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_page_text_is_the_article(tag):
    text = main_text(PAGE.format(tag=tag, comment="I have a long opinion on this. " * 40))
    assert text == "Head­line First part of it. Second <part> with many more words to read in it. one two"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content has-sidebar">{}</div>',
        '<article class="post no-comments">{}</article>',
        '<form id="aspnetForm"><div>{}</div></form>',
        '<div class="sidebar"><main>{}</main></div>',
        '<div id="widget">{}</div><div class="comments-area"><article class="comment">' + "A reply. " * 90 + "</article></div>",
    ],
)
def test_names_around_the_article_dont_hide_it(page):
    text = "A long sentence of the article, with all that it has to tell."
    menu = '<div class="menu">Sections of this site</div>'
    assert main_text(f"<body>{menu}{page.format(f'<p>{text}</p>' * 2)}</body>") == f"{text} {text}"


def test_links_beside_the_text_in_main_are_left_out():
    text = "A long sentence of the article, with all that it has to tell."
    links = "".join(f"<li><a href=/{i}>Another story {i}</a></li>" for i in range(9))
    assert main_text(f"<body><main><div>{f'<p>{text}</p>' * 3}</div><ul>{links}</ul></main></body>") == " ".join([text] * 3)


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "<p>x", "old"), (3, "<p>x", "old")], "id long, html string, text string")
    assert sorted(map(tuple, extract_pages(pages).collect())) == [(1, ""), (2, ""), (3, "x"), (3, "x")]


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(60, 16))
    vectors = [(c + random.normal(size=16) * s).tolist() for c in centres for s in (0.0, 0.0, 0.1, 0.15, 0.25)]
    odd = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] * 16, [1.0, 2.0], []]
    rows = [(i, v, 0) for i, v in enumerate([*vectors, *odd])]
    found = {r[0]: (r[1], r[2]) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    links = linked.sum(axis=1) - 1
    assert sum(found[i][0] for i in range(len(vectors))) >= 0.95 * links.sum()
    assert all(found[i][0] <= links[i] for i in range(len(vectors)))
    assert all(found[i] == (0, i) for i in range(len(vectors), len(rows)))
    assert all(found[i + 1][1] == found[i][1] for i in range(0, len(vectors), 5))
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def _near_pairs(count, dimension, shared, random):
    """Unit vectors with a common part, each followed by one at a cosine just above 0.95."""
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(random.normal(size=(count, dimension)) + shared * np.eye(dimension)[0])
    aside = random.normal(size=(count, dimension))
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    return np.stack([first, 0.9501 * first + math.sqrt(1 - 0.9501**2) * aside], axis=1).reshape(-1, dimension)


@pytest.mark.parametrize("shared", [0, 8])
def test_vector_links_count_on_both_sides(spark, shared):
    vectors = _near_pairs(1500, 64, shared, np.random.default_rng(6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert found["n_links"].sum() >= 0.99 * links.sum() and (found["n_links"] <= links).all()
    pairs = found["n_links"].to_numpy().reshape(-1, 2)
    assert (pairs[:, 0] == pairs[:, 1]).all()
    linked = found["n_links"] > 0
    assert (found["component_id"][linked] == found.index[linked] // 2 * 2).all()


def test_large_groups_of_near_vectors_are_counted_whole(spark):
    random = np.random.default_rng(7)
    vectors = np.vstack([np.ones(16) + random.normal(size=(2500, 16)) * 0.02, random.normal(size=(2500, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    assert (found["n_links"][:2500] >= 2499).all() and (found["component_id"][:2500] == 0).all()


def test_common_part_of_vectors_does_not_fill_one_direction(spark):
    vectors = _near_pairs(2000, 64, 8, np.random.default_rng(8))
    rows = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "id long, copies long, vector array<double>")
    dealt = _deal(rows, 128, 6).select(F.explode("directions").alias("direction")).groupBy("direction").count()
    assert dealt.agg(F.max("count")).first()[0] < len(vectors) / 4
