"""Click depths against a plain breadth-first search, and the laws of trust."""

import os

import pytest

from surfrank.operators.reach import click_depths
from surfrank.plans import crawl_edges


def plain_depths(rows, home):
    links = {}
    for page, targets in rows:
        links.setdefault(page, set()).update(targets or [])
    pages = set(links) | {t for ts in links.values() for t in ts}
    found = {p: (None, None) for p in pages}
    if home in pages:
        found[home], level, depth = (0, None), {home}, 0
        while level:
            depth += 1
            ways = {}
            for page in sorted(level, key=str.encode):
                for t in links.get(page, ()):
                    if found[t][0] is None:
                        ways.setdefault(t, (depth, page))
            found.update(ways)
            level = set(ways)
    return found


def test_click_depths_of_small_graphs(spark):
    rows = [("h", ["b", "a", "h"]), ("a", ["c"]), ("b", ["c", "c"]), ("c", ["d", "h"]), ("x", ["a"]), ("y", None), ("z", [])]
    lists = spark.createDataFrame(rows, "page string, links array<string>")
    for home in ("h", "d", "nowhere"):
        got = {r.page: (r.depth, r.via) for r in click_depths(lists, home).collect()}
        assert got == plain_depths(rows, home)


def test_trust_is_rank_when_every_page_is_trusted(spark, small_tables_dir):
    rows = crawl_edges.trust_ranks(spark, small_tables_dir, trusted="").collect()
    assert rows
    assert [r.trust for r in rows] == pytest.approx([r.rank for r in rows], rel=1e-9)


def test_trust_stays_within_rank(spark, small_tables_dir):
    rows = crawl_edges.trust_ranks(spark, small_tables_dir).collect()
    assert any(r.trust > 0 for r in rows) and any(r.trust < r.rank / 2 for r in rows)
    assert all(r.trust <= r.rank * (1 + 1e-9) for r in rows)
