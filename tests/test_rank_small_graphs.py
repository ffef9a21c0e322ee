"""Ranks of small hand-made graphs, checked against values worked out exactly.

``A>B,C`` stands for the adjacency line ``A<TAB>B,C``.
"""

from pathlib import Path

import pytest
from conftest import adjacency

from pyspark.sql import functions as F

from surfrank.operators import graph as G
from surfrank.operators import blocks
from surfrank.operators import rank as R
from surfrank.operators.blocks import Step
from surfrank.session import new_run_dir
from surfrank.sources.adjacency import parse_adjacency_lines

GRAPHS = {
    "cycle": ["A>B", "B>C", "C>A"],
    "triangle": ["A>B,C", "B>C", "C>A"],
    "feeder": ["A>B,C", "B>C", "C>A", "D>C"],
    "sink": ["A>B,C", "B>A"],
    "chain": ["A>B", "B>C"],
    "multi": ["A>A,B,B", "B>A"],
    "twice": ["A>B", "A>C", "B>A", "C>A"],
}

KEEP_10 = {
    "cycle": {"A": 1.0, "B": 1.0, "C": 1.0},
    "triangle": {"A": 1.1667391764, "B": 0.6432494118, "C": 1.1900114118},
    "feeder": {"A": 1.5002175292, "B": 0.7797482354, "C": 1.5700342354, "D": 0.15},
    "sink": {"A": 0.4379217651, "B": 0.3387314883, "C": 0.3387314883},
    "chain": {"A": 0.15, "B": 0.2775, "C": 0.385875},
    "multi": {"A": 1.1802336196, "B": 0.8197663804},
    "twice": {"A": 1.5658780564, "B": 0.15, "C": 1.4809963479},
}

PRUNE_10 = {
    "cycle": KEEP_10["cycle"],
    "triangle": KEEP_10["triangle"],
    "feeder": {"A": 1.2528717283, "B": 0.6801633626, "C": 1.2638393134},
    "sink": KEEP_10["sink"],
    "chain": {},
    "multi": KEEP_10["multi"],
    "twice": {"A": 17.4235400357, "B": 9.6050252323, "C": 9.6050252323},
}


def _ranks(df):
    return {r["page"]: r["rank"] for r in df.collect()}


def _close(got, want, tol=1e-9):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=tol), k


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_keep_ten_steps(spark, name):
    rows = parse_adjacency_lines(adjacency(spark, GRAPHS[name]))
    run = R.pagerank(rows, "keep", 10)
    _close(_ranks(run.ranks), KEEP_10[name])


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_prune_ten_steps(spark, name):
    rows = parse_adjacency_lines(adjacency(spark, GRAPHS[name]))
    run = R.pagerank(rows, "prune", 10)
    _close(_ranks(run.ranks), PRUNE_10[name])


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_keep_steps_by_name_match_numbered_loop(spark, name):
    rows = parse_adjacency_lines(adjacency(spark, GRAPHS[name]))
    state = G.init_ranks(rows)
    for _, state in R.run_steps_keep(state, 10):
        pass
    _close(_ranks(state), KEEP_10[name])


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_prune_steps_by_name(spark, name):
    rows = parse_adjacency_lines(adjacency(spark, GRAPHS[name]))
    lists = rows.where("links is not null")
    ranks = G.init_ranks(rows).select("page", "rank")
    for _ in range(10):
        ranks = R.step_prune(lists, ranks)
    _close(_ranks(ranks), PRUNE_10[name])


def test_single_steps(spark):
    rows = parse_adjacency_lines(adjacency(spark, GRAPHS["chain"]))
    want_keep = [
        {"A": 0.15, "B": 1.0, "C": 1.0},
        {"A": 0.15, "B": 0.2775, "C": 1.0},
        {"A": 0.15, "B": 0.2775, "C": 0.385875},
    ]
    want_prune = [{"B": 1.0, "C": 1.0}, {"C": 1.0}, {}]
    for i in range(3):
        _close(_ranks(R.pagerank(rows, "keep", i + 1).ranks), want_keep[i])
        _close(_ranks(R.pagerank(rows, "prune", i + 1).ranks), want_prune[i])
    twice = parse_adjacency_lines(adjacency(spark, GRAPHS["twice"]))
    _close(_ranks(R.pagerank(twice, "keep", 1).ranks), {"A": 1.85, "B": 1.0, "C": 1.0})
    _close(_ranks(R.pagerank(twice, "prune", 1).ranks), {"A": 1.85, "B": 1.85, "C": 1.85})


def test_stars_unique_pages(spark):
    spec = ["H>" + ",".join(f"h{i:02d}" for i in range(30)), "K>" + ",".join(f"k{i}" for i in range(5))]
    spec += [f"h{i:02d}>H" for i in range(30)] + [f"k{i}>K" for i in range(5)]
    rows = parse_adjacency_lines(adjacency(spark, spec))
    for mode in ("keep", "prune"):
        got = _ranks(R.pagerank(rows, mode, 10, unique_pages=True).ranks)
        assert got["H"] == pytest.approx(11.7011059097, abs=1e-9)
        assert got["K"] == pytest.approx(2.4760146082, abs=1e-9)
        assert got["k3"] == pytest.approx(0.7047970784, abs=1e-9)
        assert got["h17"] == pytest.approx(0.6432964697, abs=1e-9)


def test_hot_source_is_split_over_partitions(spark):
    # One page holds most distinct links; with a tiny partition budget it is salted.
    spec = ["A>" + ",".join([f"x{i}" for i in range(60)] + ["B"] * 5 + ["A"]), "B>A", "C>A,B", "x7>A"]
    rows = parse_adjacency_lines(adjacency(spark, spec))
    links, listed = R.link_rows_from_lists(rows)
    g = R.number_graph(links, listed, partitions=8)
    assert g.splits.count() == 1
    assert g.edges.select("salt").distinct().count() > 1
    split = _ranks(R.pagerank(rows, "keep", 10, unique_pages=True, partitions=8).ranks)
    state = G.init_ranks(rows)
    for _, state in R.run_steps_keep(state, 10):
        pass
    _close(split, _ranks(state))


def test_edge_table_ranking_matches_adjacency_ranking(spark):
    # Repeated rows, a self-link, a NULL target and a page that is only a target.
    edges = spark.createDataFrame(
        [("A", "B"), ("A", "B"), ("A", "C"), ("A", "A"), ("B", "C"), ("C", "A"), ("C", None), ("D", "C"), ("C", "E")],
        "src string, dst string",
    )
    for mode in ("keep", "prune"):
        want = _ranks(R.pagerank(G.from_edges(edges), mode, 10, unique_pages=True).ranks)
        got = _ranks(R.pagerank_edges(edges, mode, 10).ranks)
        _close(got, want)


def test_hot_source_with_repeated_pair_is_merged(spark):
    rows = [("A", "B")] * 40 + [("A", f"t{i}") for i in range(30)] + [("B", "A"), ("t3", "A")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    g = R.number_graph(R.link_rows_from_edges(edges), None, True, partitions=8)
    assert g.edge_count == 33
    assert g.splits.count() == 1
    state = G.init_ranks(G.from_edges(edges).select("page", "links"))
    for _, state in R.run_steps_keep(state, 10):
        pass
    _close(_ranks(R.pagerank_edges(edges, "keep", 10, partitions=8).ranks), _ranks(state))


def test_graph_without_links(spark):
    rows = spark.createDataFrame([("A", []), ("B", []), ("C", None)], "page string, links array<string>")
    assert _ranks(R.pagerank(rows, "keep", 10).ranks) == {"A": pytest.approx(0.15), "B": pytest.approx(0.15)}
    assert _ranks(R.pagerank(rows, "keep", 10, unique_pages=True).ranks) == {
        "A": pytest.approx(0.15),
        "B": pytest.approx(0.15),
    }
    assert _ranks(R.pagerank(rows, "prune", 10).ranks) == {}


def test_empty_input(spark):
    rows = spark.createDataFrame([], "page string, links array<string>")
    edges = spark.createDataFrame([], "src string, dst string")
    for mode in ("keep", "prune"):
        assert R.pagerank(rows, mode, 10).ranks.count() == 0
        assert R.pagerank_edges(edges, mode, 10).ranks.count() == 0


@pytest.mark.parametrize("mode", ["keep", "prune"])
def test_ranking_leaves_only_names_and_the_last_step(spark, mode):
    runs = Path(new_run_dir(spark, "any").removeprefix("file:")).parent
    before = set(runs.glob("*"))
    lists = parse_adjacency_lines(adjacency(spark, ["A>B,C", "B>C,A", "C>A", "C>A,B"]))
    result = R.pagerank(lists, mode, 7).ranks
    left = {p.relative_to(run).as_posix() for run in set(runs.glob("*")) - before for p in run.rglob("*.parquet")}
    assert {str(Path(p).parent) for p in left} == {"graph/names", "step-7"}
    assert {r["page"] for r in result.collect()} == {"A", "B", "C"}


def test_pages_with_equal_hashes_get_numbers_of_their_own(spark, monkeypatch):
    # The first hash cannot tell pages apart whose names are of one length.
    by_hash = R.page_id

    def first_alike(name, seed, digits):
        return F.length(name).cast("long") if seed == 0 else by_hash(name, seed, digits)

    monkeypatch.setattr(R, "page_id", first_alike)
    rows = [("A", "B"), ("A", "B"), ("A", "CC"), ("B", "CC"), ("CC", "A"), ("D", "CC"), ("CC", "E")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    g = R.number_edges(edges)
    assert g.names.select("id").distinct().count() == g.page_count == 5
    state = G.init_ranks(G.from_edges(edges).select("page", "links"))
    for _, state in R.run_steps_keep(state, 10):
        pass
    _close(_ranks(R.pagerank_edges(edges, "keep", 10).ranks), _ranks(state))


def test_only_names_are_written_before_the_first_step(spark):
    work = new_run_dir(spark, "numbering")
    edges = spark.createDataFrame([("A", "B"), ("B", "A"), ("C", "A")], "src string, dst string")
    R.number_edges(edges, work_dir=work)
    assert [p.name for p in Path(work.removeprefix("file:")).iterdir()] == ["names"]


def test_steps_send_sums_without_page_numbers(spark):
    # Several steps at a time find the same step at which ranks settle as one at a time.
    rows = [(f"p{i}", f"p{i * i % 23}") for i in range(40)] + [(f"p{i}", f"p{i + 1}") for i in range(30)]
    edges = spark.createDataFrame(rows, "src string, dst string")
    many = R.pagerank_edges(edges, "keep", 200, tolerance=1e-6, checkpoint_interval=7)
    single = R.pagerank_edges(edges, "keep", 200, tolerance=1e-6, checkpoint_interval=1)
    assert many.steps == single.steps == len(many.trace) and many.trace[-1].max_relative_change <= 1e-6 < many.trace[-2].max_relative_change
    _close(_ranks(many.ranks), _ranks(R.pagerank_edges(edges, "keep", many.steps).ranks))

    g = R.number_edges(edges, in_blocks=True)
    once = g.blocks.run(None, 0.0, 1, Step(0.85))
    assert set(g.blocks.run(None, 0.0, 2, Step(0.85)).columns) == set(once.columns)
    sent = g.blocks.laid.groupBy("block").applyInArrow(blocks._first_sent(g.partitions), blocks._SENT)
    assert sent.count() <= g.partitions * (g.partitions + 1)  # a row for two blocks, not for a link
