"""Links of HTML pages, and ranks kept up to date, against plain Python.  All pages are made up."""

import os
from collections import defaultdict

import pytest

from surfrank.operators import feed as FD
from surfrank.operators import update
from surfrank.operators.update import SavedRanks, current_ranks, update_ranks
from surfrank.plans import crawl_feed, web_pages
from surfrank.plans.tables import adjacency_feed
from surfrank.sources.html import html_adjacency, links_of, resolve

# The examples of RFC 3986, section 5.4, without their fragments.
BASE = "http://a/b/c/d;p?q"
EXAMPLES = {
    "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": BASE, "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y",
    ";x": "http://a/b/c/;x", "g;x?y#s": "http://a/b/c/g;x?y", "": BASE, ".": "http://a/b/c/", "./": "http://a/b/c/",
    "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g",
    "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y",
    "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g:h": None, "mailto:x@y": None, "HTTPS://X/Ä?": "HTTPS://X/Ä?",
}


def test_addresses_resolve_as_the_standard_says():
    assert {link: resolve(BASE, link) for link in EXAMPLES} == EXAMPLES
    assert resolve("http://a", "g") == "http://a/g" and resolve("https://x.example/b/c?q=1", "/a#top") == "https://x.example/a"


def test_links_of_a_page():
    html = """<!-- <a href=no1> --><script>"<a href='no2'>"</script><style><a href=no3></style><A HREF = " /a,b?x=1&amp;y=2#z ">x</A>
    <a name=n>no</a><area href=no4><a href='&eacute;'><a href><a href="a" href="no5"><a href=javascript:void(0)><a title=">" href=//h/>y<a href=a"""
    assert links_of("http://a/b", html)[:5] == ["http://a/a,b?x=1&y=2", "http://a/é", "http://a/a", "http://h/"]


def test_newest_page_of_a_name_counts(spark):
    rows = [(1, "http://a/#x", "<a href=b>"), (3, "http://a/", "<a href=c><a href=c>"), (3, "http://a/", "<a href=c><a href=c>")]
    rows += [(2, "http://b/", "none"), (4, None, "<a href=c>"), (5, "http://c/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page: r.links for r in html_adjacency(pages).collect()} == {"http://a/": ["http://a/c"] * 2, "http://b/": []}


def steps(lists, turns, first):
    pages = lists.keys() | {t for ts in lists.values() for t in ts}
    ranks = {p: first for p in lists}
    for _ in range(turns):
        inbound = defaultdict(float)
        for p, ts in lists.items():
            for t in ts:
                inbound[t] += ranks[p] / len(ts)
        ranks = {p: 0.15 + 0.85 * inbound[p] for p in pages}
    return ranks


def test_ranks_of_html_pages(spark, small_tables_dir):
    got = web_pages.rank_html_pages(spark, small_tables_dir).collect()
    lists = {}
    for r in sorted(spark.read.parquet(f"{small_tables_dir}/pages.parquet").dropna(subset=["url", "html"]).collect(), key=lambda r: r.page_id):
        lists[r.url.split("#")[0]] = links_of(r.url, r.html)
    want = steps(lists, 10, 1.0)
    named = [t for ts in lists.values() for t in ts]
    assert named and len(got) == len(want) and sum(r.in_links for r in got) == len(named)
    assert {r.page: r.rank for r in got} == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_updated_ranks_are_the_exact_ones(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    got = {r.page: r.rank for r in crawl_feed.rank_update(spark, folder).collect()}
    lists = {r.page: r.links for r in FD.current_adjacency(adjacency_feed(spark, folder)).collect()}
    assert got == pytest.approx(steps(lists, 250, 1.0), rel=1e-6)


def test_many_updates_give_the_ranks_of_one(spark, monkeypatch):
    monkeypatch.setattr(update, "LAYERS", 3)
    table = lambda lists: spark.createDataFrame(list(lists.items()), "page string, links array<string>")
    lists = {"a": ["b", "c", "c"], "b": ["a", "x"], "c": [], "far": ["farther"], "farther": ["end"]}
    saved = update_ranks(spark, SavedRanks(), table(lists), tolerance=0.01)
    for change, reached in (({"far": []}, {"far", "farther", "end"}), ({"c": ["new", "c"], "new": ["a"]}, {"a", "b", "c", "new", "x"})):
        saved = update_ranks(spark, saved, table(change), tolerance=0.01)
        lists |= change
        touched = {r.page for r in spark.read.parquet(saved.ranks[-1]).collect()}
        assert touched == reached or len(saved.ranks) == 1
        got = {r.page: r.rank for r in current_ranks(spark, saved).collect()}
        assert got == pytest.approx(steps(lists, 250, 1.0), rel=0.01)
    assert len(saved.ranks) == 1  # layers were merged
    nothing = spark.createDataFrame([], "page string, links array<string>")
    assert update_ranks(spark, saved, nothing) == saved


@pytest.mark.parametrize("few", [0, 4])
def test_changes_felt_widely_take_whole_steps(spark, monkeypatch, few):
    # With few = 4, the second update is followed from page to page at first.
    monkeypatch.setattr(update, "FEW", few)
    table = lambda lists: spark.createDataFrame(list(lists.items()), "page string, links array<string>")
    lists = {"a": ["b", "c", "c"], "b": ["a", "x"], "c": ["d"], "d": ["a"], "lone": [], "old": ["gone"]}
    saved = SavedRanks()
    for change in (dict(lists), {"a": ["new", "d"], "old": []}):
        saved = update_ranks(spark, saved, table(change))
        lists |= change
        assert len(saved.ranks) == 1  # all pages were ranked together
        got = {r.page: r.rank for r in current_ranks(spark, saved).collect()}
        assert got == pytest.approx(steps(lists, 250, 1.0), rel=1e-6)
