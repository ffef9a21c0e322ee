"""Keep-mode ranks estimated from random walks.

Unrolling ten keep steps from ranks 1.0 on the pages with lists gives, for
every page ``p`` of the graph::

    r10 = (1-d) * sum_{j=0..9} (d M)^j 1  +  (d M)^10 r0

where ``(M r)(p)`` sums ``r(v) / deg(v)`` over the links ``v -> p`` and ``r0``
is 1 on pages with a list.  ``(M^j 1)(p)`` is the expected number of ways a
random walk that starts on a uniformly chosen page and follows uniformly
chosen links reaches ``p`` after ``j`` moves, scaled by the page count.  So
``walkers`` walks start on every page, each moves up to ten times, and at move
``j`` adds ``(1-d) d^j / walkers`` to the page it stands on (and, at move ten,
``d^10 / walkers`` if it started on a page with a list).  A walk that reaches
a page without links stops, as rank does there.  The estimate is unbiased;
its error shrinks with ``sqrt(walkers)``.

Walkers on one page are interchangeable, so only their number is kept.  In each
move they are dealt evenly over the page's links, from a link chosen by a hash of
page, move and seed: every link is as likely as under free choice, with less
spread.  All links are numbered in one order, so a page's links are a range of
numbers and the join that moves the walkers has no number twice on either side.
Pages are numbered as well, so no move carries the names of the pages linked to.
A popular page is therefore one row, however many walkers stand on it and
however few links it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.operators import graph as G
from surfrank.operators import rank as R
from surfrank.operators.report import with_positions
from surfrank.session import new_run_dir, snapshot

WALKERS_PER_PAGE = 16
STEPS = 10
_STRETCH = 1 << 16  # links of a page that one array names


def monte_carlo_ranks(
    edges: DataFrame,
    walkers: int = WALKERS_PER_PAGE,
    steps: int = STEPS,
    damping: float = G.DAMPING,
    seed: int = 17,
) -> DataFrame:
    """Estimate keep-mode ranks after ``steps`` steps (one at least); ``(page, rank, visits)``.

    ``edges`` holds one ``(src, dst)`` row per link; rows with a NULL are
    dropped.  ``visits`` counts the walk positions that landed on the page.
    """
    work = new_run_dir(edges.sparkSession, "walks")
    known = edges.select("src", "dst").dropna()
    placed = with_positions(known, ["src", "dst"])
    no_links = (F.lit(None).cast("long").alias("first"), F.lit(0).cast("long").alias("links"))
    pages = (
        placed.select(F.col("src").alias("page"), F.col("position").alias("first"), F.lit(1).cast("long").alias("links"))
        .unionByName(placed.select(F.col("dst").alias("page"), *no_links))
        .groupBy("page")
        .agg(F.min("first").alias("first"), F.sum("links").alias("links"))
    )
    pages = snapshot(pages, f"{work}/pages")
    number = R.distinct_ids(pages, pages.count())
    pages = pages.withColumn("id", number("page"))
    links = snapshot(placed.select("position", number("dst").alias("dst")), f"{work}/links")

    standing = pages.select("id", F.lit(walkers).cast("long").alias("n"))
    visits = []
    for j in range(steps + 1):
        # Who has moved started on a page with links, so the last weight holds for all.
        weight = damping**j * (1.0 - float(damping) if j < steps else 1.0) / walkers
        visits.append(standing.select("id", "n", (F.col("n") * F.lit(weight)).alias("rank")))
        if j < steps:
            moved = _dealt(standing.join(pages.where("links > 0"), "id"), F.xxhash64("page", F.lit(j), F.lit(seed)))
            moved = moved.join(links, "position").groupBy(F.col("dst").alias("id"))
            standing = snapshot(moved.agg(F.sum("n").alias("n")), f"{work}/standing-{j + 1}")
    union = visits[0]
    for v in visits[1:]:
        union = union.unionByName(v)
    seen = union.groupBy("id").agg(F.sum("rank").alias("rank"), F.sum("n").alias("visits"))
    return pages.select("id", "page").join(seen, "id").select("page", "rank", "visits")


def _dealt(standing: DataFrame, chance) -> DataFrame:
    """``position, n``: the links that the walkers of each page take, and how many take each."""
    taken = F.least("n", "links")
    begins = standing.select(
        "n",
        "links",
        "first",
        F.pmod(chance, F.col("links")).alias("start"),
        taken.alias("taken"),
        F.explode(F.sequence(F.lit(0).cast("long"), taken - 1, F.lit(_STRETCH).cast("long"))).alias("begin"),
    )
    end = F.least(F.col("begin") + _STRETCH, F.col("taken")) - 1
    each = begins.select("n", "links", "first", "start", F.explode(F.sequence("begin", end)).alias("i"))
    return each.select(
        (F.col("first") + (F.col("start") + F.col("i")) % F.col("links")).alias("position"),
        (F.expr("n div links") + (F.col("i") < F.col("n") % F.col("links")).cast("long")).alias("n"),
    )
