"""Estimators against exact answers, and the shape of the ranking plans."""

import random
from pathlib import Path

import pytest
from conftest import adjacency
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from surfrank.operators import graph as G
from surfrank.operators import rank as R
from surfrank.operators import walks as W
from surfrank.session import new_run_dir
from surfrank.sources.adjacency import parse_adjacency_lines


def ranks(df):
    return {r["page"]: r["rank"] for r in df.collect()}


def random_edges(n_pages, n_edges, seed):
    rnd = random.Random(seed)
    rows = [(f"p{rnd.randrange(n_pages)}", f"p{rnd.randrange(n_pages)}") for _ in range(n_edges)]
    rows += [("p0", "hub")] * (n_edges // 3)  # a hot pair holding a quarter of the rows
    rows += [("hub", "p1"), ("p2", None)]
    return rows


def test_random_walks_estimate_ten_step_ranks(spark):
    edges = spark.createDataFrame(random_edges(40, 160, 1), "src string, dst string")
    adj = G.from_edges(edges)
    exact = ranks(R.pagerank(adj, "keep", 10, unique_pages=True).ranks)
    found = W.monte_carlo_ranks(edges, walkers=400).collect()
    est = {r["page"]: r["rank"] for r in found}
    assert min(r["visits"] for r in found) >= 400  # every page starts that many walks
    assert set(est) == set(exact)
    total_exact = sum(exact.values())
    total_est = sum(est.values())
    assert total_est == pytest.approx(total_exact, rel=0.03)
    worst = max(abs(est[p] - exact[p]) for p in exact)
    assert worst < 0.15 * max(exact.values())


def test_step_plan_moves_ranks_not_edges(spark):
    edges = spark.createDataFrame(random_edges(30, 90, 2), "src string, dst string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        g = R.number_graph(R.link_rows_from_edges(edges), None, True, partitions=8)
        ranks0 = g.names.where("listed").select("id", (g.names.id * 0 + 1.0).alias("rank"))
        plan = R._propagate(g, ranks0, 0.15, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan_side = plan.split("SortMergeJoin", 1)[1]
    edge_branch = scan_side.split("InMemoryTableScan", 1)[0]
    assert "Exchange" not in edge_branch
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


simple_graphs = st.lists(
    st.tuples(st.sampled_from("ABCDEFG"), st.lists(st.sampled_from("ABCDEFGH"), min_size=0, max_size=4)),
    min_size=1,
    max_size=7,
    unique_by=lambda t: t[0],
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=simple_graphs)
def test_mode_properties(spark, graph):
    rows = spark.createDataFrame(graph, "page string, links array<string>")
    keep = ranks(R.pagerank(rows, "keep", 10, unique_pages=True).ranks)
    prune = ranks(R.pagerank(rows, "prune", 10, unique_pages=True).ranks)
    assert all(v >= 0.15 - 1e-12 for v in keep.values())
    assert set(prune) <= set(keep)
    for p, v in prune.items():
        assert v <= keep[p] + 1e-9
    pages = {p for p, _ in graph} | {t for _, ls in graph for t in ls}
    assert set(keep) == pages
    targets = {t for _, ls in graph for t in ls}
    if {p for p, _ in graph} <= targets:
        assert set(prune) == set(keep)
        for p in keep:
            assert prune[p] == pytest.approx(keep[p], abs=1e-9)


def test_m_plus_n_steps_through_saved_state(spark):
    rows = parse_adjacency_lines(adjacency(spark, ["A>B,C", "B>C", "C>A", "D>C", "A>D"]))
    state = G.init_ranks(rows)
    states = dict(R.run_steps_keep(state, 7))
    resumed = dict(R.run_steps_keep(states[3], 4))
    a, b = ranks(states[7]), ranks(resumed[4])
    assert a.keys() == b.keys()
    for p in a:
        assert a[p] == pytest.approx(b[p], abs=1e-12)


def test_keep_step_total(spark):
    # After a keep step, total = (1-d) * pages + d * total rank of pages with at least one link.
    rows = parse_adjacency_lines(adjacency(spark, ["A>B,C", "B>C", "C>A,E", "D>C", "F>,"]))
    state = G.init_ranks(rows)
    nxt = R.step_keep(state).collect()
    with_links = sum(r["rank"] for r in state.collect() if r["links"])
    assert sum(r["rank"] for r in nxt) == pytest.approx(0.15 * len(nxt) + 0.85 * with_links, abs=1e-12)


def test_walkers_move_by_number_not_by_name(spark):
    runs = Path(new_run_dir(spark, "any").removeprefix("file:")).parent
    before = set(runs.glob("walks-*"))
    edges = spark.createDataFrame(random_edges(30, 90, 2), "src string, dst string")
    got = W.monte_carlo_ranks(edges)
    (run,) = set(runs.glob("walks-*")) - before
    assert dict(spark.read.parquet(f"{run}/standing-1").dtypes) == {"id": "bigint", "n": "bigint"}
    assert {r["page"] for r in got.collect()} == {p for e in edges.dropna().collect() for p in e}
