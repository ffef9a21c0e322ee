"""Regions and related pages against plain Python on random graphs and on whole tables."""

import os
import random
from collections import Counter

import pytest
from surfrank.operators.regions import bow_tie_regions
from surfrank.plans.tables import link_edges


def table(spark, links):
    return spark.createDataFrame(links, "src string, dst string")


def reach(links, start):
    found, level = set(start), set(start)
    while level:
        level = {t for p in level for t in links.get(p, ())} - found
        found |= level
    return found


def plain_regions(rows):
    out, into = {}, {}
    for s, t in rows:
        if t is not None:
            out.setdefault(s, set()).add(t)
            into.setdefault(t, set()).add(s)
    pages, sets = sorted(out.keys() | into.keys(), key=str.encode), {}
    for p in pages:
        if p not in sets:
            both = reach(out, [p]) & reach(into, [p])
            sets.update(dict.fromkeys(both, both))
    if not pages:
        return {}
    core = max((sets[p] for p in pages), key=len)
    ahead, before = reach(out, core), reach(into, core)
    return {p: "core" if p in core else "in" if p in before else "out" if p in ahead else "other" for p in pages}


def test_regions_of_small_graphs(spark):
    rng = random.Random(2)
    shapes = [
        [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("e", "d")],
        [("b", "é"), ("é", "b"), ("a", "c"), ("c", "a"), ("c", "c"), ("x", None)],
        [("b", "c"), ("a", "b"), ("c", "c")],
        [("x", None)],
        # A hub that reaches everything in short cycles, and a longer cycle that only it leads to.
        [(h, t) for t in "bcde" for h in "a"] + [("b", "a")] + [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)] + [("a", "r3")],
        [(f"p{rng.randrange(40)}", f"p{rng.randrange(40)}") for _ in range(45)],
    ]
    for links in shapes:
        assert {r.page: r.region for r in bow_tie_regions(table(spark, links)).collect()} == plain_regions(links)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_regions_of_tables(spark, tables):
    edges = link_edges(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables)).select("src", "dst")
    got = bow_tie_regions(edges).collect()
    want = plain_regions([tuple(r) for r in edges.collect()])
    assert len(got) == len(want) and {r.page: r.region for r in got} == want


def plain_related(rows, most=10):
    sources = {}
    for s, t in rows:
        if t is not None:
            sources.setdefault(t, set()).add(s)
    targets = {}
    for t, own in sources.items():
        for s in own:
            targets.setdefault(s, []).append(t)
    out = set()
    for t, own in sources.items():
        common = Counter(u for s in own for u in targets[s] if u != t)
        ranked = sorted((-n / (len(own) + len(sources[u]) - n), u.encode(), n) for u, n in common.items())
        out |= {(t, i, u.decode(), n, -x) for i, (x, u, n) in enumerate(ranked[:most], 1)}
    return out
