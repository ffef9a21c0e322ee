"""Damped random-surfer ranking (PageRank without division by the page count).

Every step computes, for each page ``u``::

    rank'(u) = (1 - d) + d * sum over links v -> u of rank(v) / out_degree(v)

with ``d = 0.85`` by default and ten steps.  Two modes differ in which pages
hold a rank after a step:

``keep``
    Every link target and every page with a link list holds a rank.  A page
    without in-links stays at ``1 - d``; a page holding several lists keeps
    the greatest one from the first step on.
``prune``
    Only pages that received a share hold a rank.  A page without in-links
    passes rank on once and then vanishes, and the loss cascades: an acyclic
    graph ends empty.  Each list of a page passes on the page's full rank.

Two implementations share these semantics:

* :func:`step_keep` / :func:`step_prune` take a state with string page names
  and perform one step; the file jobs chain them through saved states.
* :func:`pagerank` runs many steps.  It numbers the pages once and lays them
  out in blocks with their links (:mod:`surfrank.operators.blocks`); a step
  moves only the sums of shares that blocks send each other.

Other operators on numbered pages keep the edges as ``(src, salt, dst, share)``
longs and doubles, hash-partitioned on ``(src, salt)`` and persisted, and move
only rows of pages: those are shuffled to the edges' partitions, and what they
pass on is summed with partial aggregation before the shuffle by target.

Either way, a source with more out-links than fit in one partition is split
over several ``salt`` values, with its rank replicated to each, so one huge
page does not land in a single task.
"""

from __future__ import annotations

import itertools
import math
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Optional

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from surfrank.operators import graph as G
from surfrank.operators.blocks import FIGURES, Blocks, Step
from surfrank.session import discard, new_run_dir, snapshot

MODES = ("keep", "prune")

# Edges per partition of the numbered edge table: 4M rows of three longs and
# a double is about 100 MB in memory.
EDGES_PER_PARTITION = 4_000_000


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


# ---------------------------------------------------------------------------
# One step over a state with page names
# ---------------------------------------------------------------------------


def step_keep(state: DataFrame, damping: float = G.DAMPING) -> DataFrame:
    """One keep-mode step from any state, so it also resumes a stopped run.

    Every row with a list passes ``rank / len`` to each element.  The next
    state has one row per page that received a share or holds a non-NULL
    list; its list is the greatest of its lists.  Shares are summed with a
    partial hash aggregation and the lists are picked by a separate
    aggregation; both come out partitioned by page, so the full outer join
    that combines them needs no further shuffle.
    """
    inbound = G.sum_inbound(G.contributions(G.linking_pages(state)))
    lists = G.one_list_per_page(state)
    joined = G.attach_links(inbound, lists)
    return joined.select("page", G.damped_rank(F.col("inbound"), damping).alias("rank"), "links")


def rank_mass(state: DataFrame) -> DataFrame:
    """Total rank per page over all of its rows (several rows add up)."""
    return state.groupBy("page").agg(F.sum("rank").alias("rank"))


def step_prune(lists: DataFrame, ranks: DataFrame, damping: float = G.DAMPING) -> DataFrame:
    """One prune-mode step: only pages receiving a share keep a rank.

    Each list row of a page passes on the page's ranks summed over all its
    rank rows (the same total as pairing every list row with every rank
    row, without materializing the pairs).
    """
    mass = rank_mass(ranks)
    attached = G.attach_ranks(lists, mass)
    return G.damp(G.sum_inbound(G.contributions(attached)), damping)


# ---------------------------------------------------------------------------
# Many steps over numbered pages
# ---------------------------------------------------------------------------


@dataclass
class NumberedGraph:
    """A link graph with pages numbered and edges laid out for iteration.

    ``names``: ``id BIGINT, page STRING, listed BOOLEAN`` for every page, with
    the weight (``total``) and number (``n``) of its link rows, repeats included.
    ``edges``: ``src, salt, dst, share``, hash-partitioned on ``(src, salt)``,
    one row for each distinct link.
    ``splits``: ``src, splits`` for the few sources spread over several
    salts; fewer rows than ``partitions`` by construction (each has more than
    one in ``partitions`` of all link rows), so it is safe to broadcast.
    ``number`` turns a column with names of these pages into their ids.
    ``blocks`` replaces the laid-out ``edges`` in a graph that is only ranked.
    """

    names: DataFrame
    edges: DataFrame
    splits: DataFrame
    partitions: int
    edge_count: int
    page_count: int
    number: Callable[[str], Column]
    blocks: Optional[Blocks] = None

    def release(self) -> None:
        """Drop the edges; ``names`` stays readable."""
        (self.blocks.release if self.blocks else self.edges.unpersist)()


def link_rows_from_lists(lists: DataFrame) -> tuple:
    """``(src, dst, w)`` link rows and listed pages of adjacency rows.

    Each list element gets ``1 / len`` of its own row, so every row passes
    on its page's full rank, however many rows the page has.
    """
    rows = lists.where(F.col("links").isNotNull()).select("page", "links")
    links = rows.select(
        F.col("page").alias("src"),
        F.explode("links").alias("dst"),
        (F.lit(1.0) / F.array_size("links")).alias("w"),
    )
    return links, rows.select("page")


def link_rows_from_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, w)`` link rows of an edge table; weights are normalized later."""
    kept = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return kept.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.lit(1.0).alias("w"))


def number_graph(
    links: DataFrame,
    listed: Optional[DataFrame] = None,
    normalize: bool = False,
    partitions: Optional[int] = None,
    work_dir: Optional[str] = None,
    named_in: Optional[DataFrame] = None,
    in_blocks: bool = False,
) -> NumberedGraph:
    """Number the pages of a link graph and lay out its edges for iteration.

    ``links`` holds ``(src, dst, w)`` rows, one per link occurrence or
    already weighted; ``listed`` the pages that hold a link list (sources
    count as listed anyway).  With ``normalize``, each source's weights are
    divided by their total, which turns plain edge rows into
    ``multiplicity / out_degree`` shares.

    A page's id is a hash of its name, so links are numbered where they are
    read and names are never joined to them.  No two pages share an id: the
    distinct names are written once to the shared folder, and the hash is
    taken anew as long as two of them agree in it.  Sources with more link
    rows than one partition should hold (fewer than the partition count) have
    their edges spread over several salts by a hash of the target.  ``links``
    is read twice, for the names and for the edges; if further links name
    more pages, ``named_in`` holds them all and is read for the names.
    ``in_blocks`` lays the graph out for ranking steps only.
    """
    spark = links.sparkSession
    work_dir = work_dir or new_run_dir(spark, "ranking")

    # One aggregation finds the distinct names with what each source passes on.
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("src").alias("name"), F.lit(True).alias("listed"), F.col("w").alias("w"), one.alias("n")),
        F.struct(F.col("dst").alias("name"), F.lit(False).alias("listed"), F.lit(0.0).alias("w"), none.alias("n")),
    )
    pages = (links if named_in is None else named_in).select(F.inline(ends))
    if listed is not None:
        pages = pages.unionByName(
            listed.select(F.col("page").alias("name"), F.lit(True).alias("listed"), F.lit(0.0).alias("w"), none.alias("n"))
        )
    counted = Observation(f"links-{uuid.uuid4().hex}")
    written = snapshot(
        pages.groupBy(F.col("name").alias("page"))
        .agg(F.max("listed").alias("listed"), F.sum("w").alias("total"), F.sum("n").alias("n"))
        .observe(counted, F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("pages")),
        f"{work_dir}/names",
    )
    page_count = int(counted.get["pages"])
    number = distinct_ids(written, page_count)
    names = written.select(number("page").alias("id"), "page", "listed", "total", "n")

    # The fewer the partitions, the more of a page's shares are summed before they move.
    rows = int(counted.get["rows"])
    n_parts = partitions or max(2 * spark.sparkContext.defaultParallelism, math.ceil(rows / EDGES_PER_PARTITION))
    per_part = max(1, math.ceil(rows / n_parts))
    # Fewer than n_parts sources can each hold more than rows / n_parts link
    # rows, so this table has a proven bound and is kept as a local table.
    hot_rows = names.where(F.col("n") > per_part).select("id", F.ceil(F.col("n") / F.lit(per_part)).cast("int")).collect()
    splits = spark.createDataFrame([tuple(r) for r in hot_rows], "src bigint, splits int")

    numbered = links.where("src is not null and dst is not null").select(
        number("src").alias("src"), number("dst").alias("dst"), "w"
    )
    salt = F.pmod(F.xxhash64("dst"), F.coalesce("splits", F.lit(1))).cast("int").alias("salt")
    salted = numbered.join(F.broadcast(splits), "src", "left").select("src", salt, "dst", "w")
    if in_blocks:
        weighed = names if normalize else names.withColumn("total", F.lit(1.0))
        links = salted.withColumnRenamed("w", "share")
        return NumberedGraph(names, links, splits, n_parts, rows, page_count, number, Blocks(weighed, links, splits, n_parts))
    dealt = salted.repartition(n_parts, "src", "salt")
    # Repeated links meet in one partition, where they are merged without moving again.
    edges = dealt.groupBy("src", "salt", "dst").agg(F.sum("w").alias("share"))
    g = NumberedGraph(names, edges, splits, n_parts, 0, page_count, number)
    if normalize:
        totals = at_edges(g, names.where("n > 0").select("id", "total"))
        edges = edges.join(totals, ["src", "salt"]).select("src", "salt", "dst", (F.col("share") / F.col("total")).alias("share"))
    # The laid-out edges are persisted, not checkpointed: Spark's checkpoint
    # drops the hash partitioning, a persisted frame keeps it, so the join
    # in each step finds the edges in place and sorted.  The cache is filled
    # before any step is planned: only a materialized cached plan reports
    # its partitioning.  A lost cached partition is rebuilt from ``links``.
    edges = edges.sortWithinPartitions("src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
    return replace(g, edges=edges, edge_count=edges.count())


def distinct_ids(names: DataFrame, count: int) -> Callable[[str], Column]:
    """A function that turns a column of names into numbers of 56 bits, different for each page of ``names``.

    A number has no more digits than it takes to tell ``count`` pages apart,
    and zeros behind them, since every share that moves carries one.
    """
    digits = min(56, 2 * count.bit_length() + 4)
    for seed in itertools.count():
        number = partial(page_id, seed=seed, digits=digits)
        if names.groupBy(number("page").alias("id")).count().where("count > 1").isEmpty():
            return number


def page_id(name: str, seed: int, digits: int) -> Column:
    """A hash of the page in column ``name`` with ``digits`` binary digits, the last of 56 being zeros."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(name, F.lit(seed)), 64 - digits), 56 - digits)


def reverse(g: NumberedGraph) -> NumberedGraph:
    """The same pages with every link turned round, laid out in the same way.

    Release it before ``g``, whose edges it is built from.
    """
    per_part = max(1, math.ceil(g.edge_count / g.partitions))
    turned = g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "share")
    parts = F.ceil(F.col("count") / F.lit(per_part)).cast("int")
    hot = turned.groupBy("src").count().where(F.col("count") > per_part).select("src", parts).collect()  # fewer than partitions
    splits = g.names.sparkSession.createDataFrame([tuple(r) for r in hot], "src bigint, splits int")
    salt = F.pmod(F.xxhash64("dst"), F.coalesce("splits", F.lit(1))).cast("int").alias("salt")
    edges = turned.join(F.broadcast(splits), "src", "left").select("src", salt, "dst", "share")
    edges = edges.repartition(g.partitions, "src", "salt").sortWithinPartitions("src", "salt")
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    edges.count()
    return replace(g, edges=edges, splits=splits)


def number_edges(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    partitions: Optional[int] = None,
    work_dir: Optional[str] = None,
    in_blocks: bool = False,
) -> NumberedGraph:
    """Number an edge table, each source's rank shared out over all its rows."""
    return number_graph(link_rows_from_edges(edges, src, dst), None, True, partitions, work_dir, in_blocks=in_blocks)


def passed_on(g: NumberedGraph, ranks: Optional[DataFrame], default: Optional[float]) -> DataFrame:
    """``(dst, c)``: what every edge passes on from its source, not yet damped or summed.

    ``ranks`` holds ``(id, rank)``; a source without a row passes on
    ``default`` (or nothing when ``default`` is None).  With ``ranks`` None,
    every source passes on ``default``.
    """
    if ranks is None:
        return g.edges.select("dst", (F.col("share") * F.lit(float(default))).alias("c"))
    joined = g.edges.join(at_edges(g, ranks), ["src", "salt"], "inner" if default is None else "left")
    value = F.col("rank") if default is None else F.coalesce("rank", F.lit(float(default)))
    return joined.select("dst", (F.col("share") * value).alias("c"))


def at_edges(g: NumberedGraph, rows: DataFrame) -> DataFrame:
    """``rows`` of pages (column ``id``, renamed ``src``) moved to where the pages' edges lie."""
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("splits", F.lit(1)) - 1)).alias("salt")
    moved = rows.withColumnRenamed("id", "src").join(F.broadcast(g.splits), "src", "left")
    return moved.select("*", salts).drop("splits").repartition(g.partitions, "src", "salt")


def _propagate(g: NumberedGraph, ranks: Optional[DataFrame], default: Optional[float], damping: float) -> DataFrame:
    """One step on numbered pages; returns ``(id, rank)`` of pages receiving shares."""
    summed = passed_on(g, ranks, default).groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("inbound"))
    return summed.select("id", G.damped_rank(F.col("inbound"), damping).alias("rank"))


@dataclass
class StepStats:
    """Per-step figures of a run, for tracing convergence and pruning."""

    step: int
    pages: int
    total_rank: float
    l1_change: Optional[float] = None
    max_change: Optional[float] = None
    max_relative_change: Optional[float] = None


@dataclass
class RankRun:
    """Result of :func:`pagerank`: final ranks and, if asked for, per-step figures."""

    ranks: DataFrame
    steps: int
    trace: list = field(default_factory=list)


# Ranks are written to the shared folder every this many steps; in between,
# the plan grows by one step.
CHECKPOINT_INTERVAL = 5


def pagerank(
    lists: DataFrame,
    mode: str = "keep",
    iterations: int = 10,
    damping: float = G.DAMPING,
    *,
    unique_pages: bool = False,
    initial: Optional[DataFrame] = None,
    trace: bool = False,
    tolerance: Optional[float] = None,
    partitions: Optional[int] = None,
    checkpoint_interval: int = CHECKPOINT_INTERVAL,
) -> RankRun:
    """Rank the pages of adjacency rows; returns ``(page, rank)`` rows.

    ``lists`` holds ``(page, links)`` rows.  Rows with NULL links take part
    only as rank rows: in keep mode they add nothing, in prune mode their
    starting rank is added to the page's.  Set ``unique_pages`` when every
    page heads exactly one row (as :func:`~surfrank.operators.graph.from_edges`
    guarantees); otherwise the first keep step runs on the rows with names to
    merge repeated pages.

    ``initial`` (keep mode, unique pages) warm-starts from earlier
    ``(page, rank)`` rows; listed pages missing there start at 1.0.

    With ``tolerance``, keep-mode steps stop early once no page's rank moves
    by more than that fraction of its new rank; ``iterations`` is then the
    upper bound.  With ``trace``, per-step figures are collected in
    ``RankRun.trace``.
    """
    _check_mode(mode)
    rows = lists.select("page", "links")
    if iterations == 0:
        return RankRun(rows.select("page", F.lit(1.0).alias("rank")), 0)
    loop = _Loop(lists.sparkSession, damping, checkpoint_interval)
    if mode == "keep":
        return _pagerank_keep(loop, rows, iterations, unique_pages, initial, trace, tolerance, partitions)
    return _pagerank_prune(loop, rows, iterations, unique_pages, trace, partitions)


def pagerank_edges(
    edges: DataFrame,
    mode: str = "keep",
    iterations: int = 10,
    damping: float = G.DAMPING,
    *,
    src: str = "src",
    dst: str = "dst",
    trace: bool = False,
    tolerance: Optional[float] = None,
    partitions: Optional[int] = None,
    checkpoint_interval: int = CHECKPOINT_INTERVAL,
    graph: Optional[NumberedGraph] = None,
) -> RankRun:
    """Rank the pages of an edge table; same result as ranking ``from_edges(edges)``.

    Rows with a NULL endpoint are dropped and repeated rows are repeated
    links.  The edge rows go straight into the page numbering: no
    per-source list is ever built, repeated pairs are merged by a partial
    aggregation before the first shuffle, and out-degrees are applied on
    numbered edges.

    Several rankings of one table can share its numbering: pass the result of
    :func:`number_edges` as ``graph``, best with ``in_blocks``, and release it
    after the last.
    """
    _check_mode(mode)
    loop = _Loop(edges.sparkSession, damping, checkpoint_interval)
    loop.owns_edges = graph is None
    g = graph or number_edges(edges, src, dst, partitions, f"{loop.work_dir}/graph", in_blocks=True)
    if iterations == 0:
        return RankRun(g.names.where("listed").select("page", F.lit(1.0).alias("rank")), 0)
    if mode == "keep":
        return _pagerank_keep(loop, None, iterations, True, None, trace, tolerance, partitions, graph=g)
    return _pagerank_prune(loop, None, iterations, True, trace, partitions, graph=g)


class _Loop:
    def __init__(self, spark, damping, interval):
        self.work_dir = new_run_dir(spark, "ranking")
        self.damping = damping
        self.base = 1.0 - float(damping)
        self.interval = max(1, int(interval))
        self.owns_edges = True
        self.spark = spark
        self.last_written: Optional[str] = None

    def write(self, k, rows):
        """Write step ``k`` to the shared folder and delete the step written before it."""
        path = f"{self.work_dir}/step-{k}"
        written = snapshot(rows, path)
        if self.last_written:
            discard(self.spark, self.last_written)
        self.last_written = path
        return written

    def run(self, g, ranks, missing, first, iterations, prune=False, tolerance=None, measure="relative"):
        """Steps ``first`` to ``iterations``: the last ranks, its number and the figures of each step.

        With ``tolerance``, stops after the first step in which no rank moves
        by more, by ``measure``, one of the figures.  Steps run several at a time.  How fast changes shrink tells
        how many may follow; should one but the last of them be the step
        looked for, those up to it run again.
        """
        blocks = g.blocks or Blocks(g.names.withColumn("total", F.lit(1.0)), g.edges, g.splits, g.partitions)
        step, figures, k = Step(float(self.damping), prune), [], first - 1
        count = self.interval
        while k < iterations:
            count = min(count, iterations - k)
            path = f"{self.work_dir}/step-{k + count}"
            written = snapshot(blocks.run(ranks, missing, count, step), path)
            found = _figures(written, count)
            met = [i for i, f in enumerate(found, 1) if tolerance is not None and f[measure] <= tolerance]
            if met and met[0] < count:
                discard(self.spark, path)
                count = met[0]
                continue
            if self.last_written:
                discard(self.spark, self.last_written)
            self.last_written = path
            ranks, missing = written.where("id is not null").select("id", "rank", "before"), step.absent
            figures, k = figures + found, k + count
            if met:
                break
            count = self.interval if tolerance is None else _steps_left([f[measure] for f in figures[-4:]], tolerance)
        if g.blocks is None:
            blocks.release()
        return ranks, k, figures


def _figures(written: DataFrame, steps: int) -> list[dict]:
    """The figures of each step over all blocks."""
    each = written.where("id is null").select(F.posexplode("figures").alias("i", "x"))
    sums = {r.i: r for r in each.groupBy("i").agg(F.sum("x").alias("sum"), F.max("x").alias("max")).collect()}
    width = len(FIGURES)
    whole = lambda i, name: (sums[i].max if name in ("largest", "relative") else sums[i].sum) if i in sums else 0.0
    return [{name: whole(k * width + j, name) for j, name in enumerate(FIGURES)} for k in range(steps)]


# So many steps run at a time at most while a tolerance is far from met.
STEPS_AHEAD = 15


def _steps_left(changes: list[float], tolerance: float) -> int:
    """An estimate of the steps to ``tolerance``, from how the last ``changes`` shrank."""
    if len(changes) < 2 or not 0 < changes[-1] < changes[0]:
        return 1
    shrinks = math.log(changes[0] / changes[-1]) / (len(changes) - 1)
    return max(1, min(STEPS_AHEAD, math.ceil(math.log(changes[-1] / tolerance) / shrinks)))


def _pagerank_keep(loop, rows, iterations, unique_pages, initial, trace, tolerance, partitions, graph=None):
    base = loop.base
    ranks, missing, first = None, 0.0, 1
    if graph is not None:
        g = graph
    elif unique_pages:
        links, listed = link_rows_from_lists(rows)
        g = number_graph(links, listed, False, partitions, f"{loop.work_dir}/graph", in_blocks=True)
        if initial is not None:
            start = g.names.where("listed").join(
                initial.select("page", F.col("rank").alias("_r0")), "page", "left"
            )
            ranks = loop.write(0, start.select("id", F.coalesce("_r0", F.lit(1.0)).alias("rank")))
    else:
        if iterations == 1:
            state1 = snapshot(step_keep(G.init_ranks(rows), loop.damping), f"{loop.work_dir}/state-1")
            return RankRun(state1.select("page", "rank"), 1)
        # Every list of a page passes its rank on in the first step, only the greatest from then on.
        every, listed = link_rows_from_lists(rows)
        links, _ = link_rows_from_lists(G.one_list_per_page(rows))
        g = number_graph(links, listed, False, partitions, f"{loop.work_dir}/graph", every, in_blocks=True)
        inbound = every.groupBy(g.number("dst").alias("id")).agg(F.sum("w").alias("inbound"))
        ranks = loop.write(1, inbound.select("id", G.damped_rank(F.col("inbound"), loop.damping).alias("rank")))
        missing, first = base, 2

    ranks, steps, figures = loop.run(g, ranks, missing, first, iterations, tolerance=tolerance)
    traces = [
        StepStats(k, g.page_count, f["total"], f["l1"], f["largest"], f["relative"]) for k, f in enumerate(figures, first)
    ]
    final = g.names.join(ranks.select("id", "rank"), "id", "left").select(
        "page", F.coalesce("rank", F.lit(base)).alias("rank")
    )
    # The last step is written, so the result no longer needs the edges.
    if loop.owns_edges:
        g.release()
    return RankRun(final, steps, traces if trace or tolerance is not None else [])


def _pagerank_prune(loop, rows, iterations, unique_pages, trace, partitions, graph=None):
    traces: list = []
    if graph is not None:
        g = graph
    else:
        links, listed = link_rows_from_lists(rows)
        g = number_graph(links, listed, False, partitions, f"{loop.work_dir}/graph", in_blocks=True)
    if graph is not None or unique_pages:
        ranks = None
        if trace:
            n0 = g.names.where("listed").count()
            traces.append(StepStats(0, n0, float(n0)))
    else:
        # A page starts with 1 for each of its rows.
        number = g.number("page").alias("id")
        ranks = loop.write(0, rows.groupBy(number).agg(F.count("*").cast("double").alias("rank"), F.max(F.col("links").isNotNull()).alias("listed")).where("listed").select("id", "rank"))
        if trace:
            row = ranks.agg(F.count("*").alias("n"), F.sum("rank").alias("t")).collect()[0]
            traces.append(StepStats(0, int(row["n"]), float(row["t"] or 0.0)))
    ranks, _, figures = loop.run(g, ranks, 0.0, 1, iterations, prune=True)
    if trace:
        traces += [StepStats(k, int(f["pages"]), f["total"]) for k, f in enumerate(figures, 1)]
    final = ranks.select("id", "rank").join(g.names, "id").select("page", "rank")
    if loop.owns_edges:
        g.release()
    return RankRun(final, iterations, traces)


def settled_ranks(lists: DataFrame, initial: Optional[DataFrame], change: float, damping: float = G.DAMPING) -> DataFrame:
    """``page, rank, rest`` after as many keep-mode steps as it takes until no rank changes by more than ``change``.

    ``lists`` holds one ``(page, links)`` row a page.  ``rest`` is what the
    next step would add to the rank.  Pages missing from ``initial``
    (``page, rank``) start from the rank of a page without links to it.
    """
    loop = _Loop(lists.sparkSession, damping, STEPS_AHEAD)
    links, listed = link_rows_from_lists(lists)
    g = number_graph(links, listed, False, None, f"{loop.work_dir}/graph", in_blocks=True)
    start = None
    if initial is not None:
        known = initial.select(g.number("page").alias("id"), "page", "rank").join(g.names.select("id", F.col("page").alias("named")), "id")
        start = loop.write(0, known.where("page = named").select("id", "rank"))
    ranks, _, _ = loop.run(g, start, loop.base, 1, sys.maxsize, tolerance=change, measure="largest")
    g.release()
    base = F.lit(loop.base)
    settled = g.names.select("id", "page").join(ranks, "id", "left")
    return settled.select("page", F.coalesce("before", base).alias("rank"), F.coalesce(F.col("rank") - F.col("before"), F.lit(0.0)).alias("rest"))


def run_steps_keep(state: DataFrame, steps: int, damping: float = G.DAMPING, work_dir: Optional[str] = None):
    """Apply :func:`step_keep` ``steps`` times, saving each state; yields them.

    Each state is written to the shared folder before the next step reads
    it, so every step's plan is one step deep.
    """
    work_dir = work_dir or new_run_dir(state.sparkSession, "steps")
    for i in range(1, steps + 1):
        state = snapshot(step_keep(state, damping), f"{work_dir}/state-{i}")
        yield i, state


@dataclass
class KeptStates:
    """Keep-mode states from the second step on, whose pages and lists no longer change.

    ``pages`` holds ``id, page, links`` once for all of them, ``ranks`` for each
    step the ``id, rank`` of the pages that received a share; all others are at
    ``base``.
    """

    pages: DataFrame
    ranks: dict
    base: float


def states_after(state: DataFrame, steps: range, damping: float, work_dir: str) -> KeptStates:
    """Apply the keep-mode ``steps`` that follow ``state``, a result of :func:`step_keep`, and save each one.

    A step moves numbers only: every page has one list by now, so names and
    lists are written once and never shuffled again.
    """
    links, listed = link_rows_from_lists(state)
    g = number_graph(links, listed, False, None, f"{work_dir}/graph")
    base = 1.0 - float(damping)
    ranks = snapshot(g.names.where("listed").join(state.select("page", "rank"), "page").select("id", "rank"), f"{work_dir}/ranks")
    saved = {}
    for k in steps:
        ranks = saved[k] = snapshot(_propagate(g, ranks, base, damping), f"{work_dir}/ranks-{k}")
    g.release()
    lists = state.where(F.col("links").isNotNull()).select("page", "links")
    return KeptStates(g.names.select("id", "page").join(lists, "page", "left").select("id", "page", "links"), saved, base)


def rank_history(adjacency: DataFrame, iterations: int = 10, damping: float = G.DAMPING) -> DataFrame:
    """The keep-mode state after every step 0..iterations as one table.

    Step 0 is the starting state, one row per input row at rank 1.0.  Each
    later state is computed from the previous, saved one.
    """
    work_dir = new_run_dir(adjacency.sparkSession, "history")
    state = snapshot(G.init_ranks(adjacency.select("page", "links")), f"{work_dir}/state-0")
    out = state.select(F.lit(0).alias("iteration"), "page", "rank", "links")
    if iterations < 1:
        return out
    state = snapshot(step_keep(state, damping), f"{work_dir}/state-1")
    out = out.unionByName(state.select(F.lit(1).alias("iteration"), "page", "rank", "links"))
    if iterations < 2:
        return out
    kept = states_after(state, range(2, iterations + 1), damping, work_dir)
    # The ranks of a page come together first, so its name and list are joined once and not for every step.
    steps = [ranks.select("id", F.struct(F.lit(k).alias("k"), "rank").alias("step")) for k, ranks in kept.ranks.items()]
    ranks = reduce(DataFrame.unionByName, steps).groupBy("id").agg(F.map_from_entries(F.collect_list("step")).alias("ranks"))
    later = kept.pages.join(ranks, "id", "left").select(
        F.explode(F.sequence(F.lit(2), F.lit(iterations))).alias("iteration"), "page", "ranks", "links"
    )
    rank = F.coalesce(F.col("ranks")[F.col("iteration")], F.lit(kept.base)).alias("rank")
    return out.unionByName(later.select("iteration", "page", rank, "links"))
