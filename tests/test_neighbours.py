"""Core numbers, triangles, hub scores and link history against plain Python."""

import os
import random

import pytest

from surfrank.operators import neighbours
from surfrank.operators.feed import link_history
from surfrank.operators.hubs import hub_authority_scores
from surfrank.operators.neighbours import link_triangles, page_core_numbers
from surfrank.plans.tables import link_edges


def neighbours_of(rows):
    near = {}
    for s, t in rows:
        if t is not None:
            near.setdefault(s, set()).add(t)
            near.setdefault(t, set()).add(s)
    return {p: around - {p} for p, around in near.items()}


def peeled(rows):
    """Core numbers by taking away the page with the fewest neighbours left, again and again."""
    near, cores, depth = neighbours_of(rows), {}, 0
    while near:
        page = min(near, key=lambda p: len(near[p]))
        depth = max(depth, len(near[page]))
        cores[page] = depth
        for other in near.pop(page):
            near[other].discard(page)
    return cores


def random_links(seed, pages, links):
    rng = random.Random(seed)
    made = [(f"p{rng.randrange(pages)}", f"p{int(pages * rng.random() ** 3)}") for _ in range(links)]
    return made + [("hub", f"p{i}") for i in range(pages)] + [("alone", "alone"), ("p1", None), *made[:20]]


EXAMPLE = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")]


def table(spark, links):
    return spark.createDataFrame(links, "src string, dst string")


@pytest.mark.parametrize("links", [EXAMPLE, random_links(1, 60, 400), [("x", None)]])
def test_cores_and_triangles_of_small_graphs(spark, links):
    edges = table(spark, links)
    assert {r.page: r.core for r in page_core_numbers(edges).collect()} == peeled(links)
    near = neighbours_of(links)
    want = {p: (len(a), sum(len(near[q] & a) for q in a) // 2) for p, a in near.items()}
    got = link_triangles(edges).collect()
    assert {r.page: (r.neighbours, r.triangles) for r in got} == want
    for r in got:
        pairs = r.neighbours * (r.neighbours - 1) / 2
        assert r.clustering == (r.triangles / pairs if pairs else None)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cores_of_tables(spark, tables):
    edges = link_edges(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables)).select("src", "dst")
    got = page_core_numbers(edges).collect()
    want = peeled([tuple(r) for r in edges.collect()])
    assert len(got) == len(want) and {r.page: r.core for r in got} == want


def test_hubs_and_authorities(spark):
    got = {r.page: (round(r.authority, 7), round(r.hub, 7)) for r in hub_authority_scores(table(spark, [("a", "c"), ("b", "c"), ("b", "d")])).collect()}
    assert got["c"][0] == pytest.approx(0.8506508, abs=1e-5) and got["b"][1] == pytest.approx(0.8506508, abs=1e-5)
    assert got["a"][0] == got["b"][0] == got["c"][1] == got["d"][1] == 0
    assert hub_authority_scores(table(spark, [("a", None)])).collect() == []


def test_history_of_a_returning_link(spark):
    days = [(1, ["x", "y", "x"]), (2, ["x"]), (3, None), (4, []), (5, ["x", "p"]), (5, ["y"])]
    feed = spark.createDataFrame([(i, "p", links, day) for i, (day, links) in enumerate(days)] * 2, "feed_id long, page string, links array<string>, day int")
    feed = feed.selectExpr("feed_id", "page", "links", "make_timestamp(2026, 3, day, 0, 0, 0) as crawled_at")
    got = {(r.target, r.appeared_at.day, r.gone_at and r.gone_at.day, r.crawls) for r in link_history(feed).collect()}
    assert got == {("x", 1, 4, 2), ("y", 1, 2, 1), ("y", 5, None, 1)}


def test_settled_pages_are_not_counted_again(spark, monkeypatch):
    told, lowered = [], neighbours._lowered
    monkeypatch.setattr(neighbours, "_lowered", lambda rows: told.append(rows.count()) or lowered(rows))
    woven = [(f"w{i}", f"w{j}") for i in range(8) for j in range(i)]
    chain = [(f"c{i}", f"c{i + 1}") for i in range(6)]
    edges = spark.createDataFrame(woven + chain, "src string, dst string")
    found = {r.page: r.core for r in neighbours.page_core_numbers(edges).collect()}
    assert found == {f"w{i}": 7 for i in range(8)} | {f"c{i}": 1 for i in range(7)}
    assert told[0] == 2 * len(woven + chain) and max(told[1:]) <= 2 * len(chain)
