"""How closely a page's neighbours are woven together: core numbers and triangles.

Two different pages are neighbours if either links to the other.  Their
numbered pairs are laid out once, a row each way; only rows of pages move.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from surfrank.operators import rank as R
from surfrank.session import discard, new_run_dir, snapshot


def _neighbour_graph(edges: DataFrame, work: str) -> R.NumberedGraph:
    """All pages, numbered, and each with its distinct neighbours."""
    links = edges.where("src is not null and dst is not null").select("src", "dst")
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = links.where("src <> dst").select(F.inline(ways)).withColumn("w", F.lit(1.0))
    alone = links.where("src = dst").select(F.col("src").alias("page"))
    return R.number_graph(both, alone, work_dir=f"{work}/graph")


def _counted(g: R.NumberedGraph) -> DataFrame:
    """``id, n``: how many neighbours each page has that has any."""
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"))


def page_core_numbers(edges: DataFrame) -> DataFrame:
    """``page, core`` for every page of an edge table ``(src, dst)``.

    ``core`` is the greatest k for which the page belongs to some set of pages
    that all have k neighbours or more within the set; 0 without neighbours.
    Rows with a NULL name are dropped; repeated links, links of a page to
    itself and directions change nothing.

    Every page starts from its number of neighbours and lowers it to the
    greatest k that k of its neighbours still hold, until no page moves.  A
    page's neighbours are counted by the number they hold before they are
    brought together, so a page with very many has few rows.  After the first
    turn only pages are counted again that a neighbour has fallen below.
    """
    work = new_run_dir(edges.sparkSession, "cores")
    g = _neighbour_graph(edges, work)
    cores = _counted(g).withColumnRenamed("n", "core")
    lowered, turn = _lowered(g.edges.join(R.at_edges(g, cores), ["src", "salt"]).select(F.col("dst").alias("id"), "core")), 0
    while True:
        both = cores.select("id", F.col("core").alias("before")).join(lowered, "id", "left")
        seen = Observation(f"cores-{uuid.uuid4().hex}")
        both = both.select("id", F.least("before", "core").alias("core"), "before")
        path = f"{work}/cores-{turn}"
        cores = snapshot(both.observe(seen, F.count_if(F.col("core") < F.col("before")).alias("moved")), path)
        if turn:
            discard(edges.sparkSession, f"{work}/cores-{turn - 1}")
        if not seen.get["moved"]:
            break
        lowered, turn = _lowered(_told(g, cores)), turn + 1
    g.release()
    return g.names.join(cores, "id", "left").select("page", F.coalesce("core", F.lit(0)).cast("long").alias("core"))


def _lowered(told: DataFrame) -> DataFrame:
    """``id, core``: the greatest k that k neighbours of a page hold; ``told`` has a row for each neighbour's number."""
    counts = told.groupBy("id", "core").agg(F.count("*").alias("pages"))
    holding = F.sum("pages").over(Window.partitionBy("id").orderBy(F.desc("core")))
    return counts.select("id", F.least("core", holding).alias("core")).groupBy("id").agg(F.max("core").alias("core"))


def _told(g: R.NumberedGraph, cores: DataFrame) -> DataFrame:
    """``id, core``: the numbers of all neighbours, for the pages that lost one of those holding their own number."""
    fallen = cores.where("core < before").select("id", F.col("core").alias("now"), "before")
    news = g.edges.join(R.at_edges(g, fallen), ["src", "salt"]).select(F.col("dst").alias("id"), "now", "before")
    holds = cores.select("id", "core")
    asking = news.join(holds, "id").where("now < core and core <= before").select("id").distinct()
    asked = g.edges.join(R.at_edges(g, asking), ["src", "salt"]).select("src", F.col("dst").alias("id"))
    return asked.join(holds, "id").select(F.col("src").alias("id"), "core")


def link_triangles(edges: DataFrame) -> DataFrame:
    """``page, neighbours, triangles, clustering`` for every page of an edge table ``(src, dst)``.

    ``triangles`` counts the pairs of a page's neighbours that are neighbours
    of each other, and ``clustering`` is their share of all such pairs, NULL
    with fewer than two neighbours.  NULL names, repeated links, links of a
    page to itself and directions are treated as in :func:`page_core_numbers`.

    Pages are put in order of their number of neighbours, and each keeps a
    list of the neighbours after it.  No list is longer than the root of
    twice the number of pairs, and the most linked pages have the shortest.
    A triangle is found once, at its first two pages: the third is in both
    lists.
    """
    work = new_run_dir(edges.sparkSession, "triangles")
    g = _neighbour_graph(edges, work)

    sizes = snapshot(_counted(g), f"{work}/sizes")
    sized = g.edges.join(R.at_edges(g, sizes), ["src", "salt"])
    pairs = sized.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.max(F.when(F.col("src") < F.col("dst"), F.col("n"))).alias("a_n"),
        F.max(F.when(F.col("src") > F.col("dst"), F.col("n"))).alias("b_n"),
    )
    a_first = F.struct("a_n", "a") < F.struct("b_n", "b")
    ordered = pairs.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("id"), F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("next"))
    lists = snapshot(ordered.groupBy("id").agg(F.collect_list("next").alias("after")), f"{work}/lists")

    # Each page's list goes to the neighbours before it: those that it does not name.
    sent = g.edges.join(R.at_edges(g, lists.withColumnRenamed("after", "shown")), ["src", "salt"])
    sent = sent.where(~F.array_contains("shown", F.col("dst"))).select(F.col("dst").alias("id"), F.col("src").alias("second"), "shown")
    met = sent.join(lists.where(F.size("after") > 1), "id").select("id", "second", F.array_intersect("after", "shown").alias("third"))
    found = F.size("third").cast("long")
    corners = F.concat(
        F.array(F.struct("id", found.alias("n")), F.struct(F.col("second").alias("id"), found.alias("n"))),
        F.transform("third", lambda page: F.struct(page.alias("id"), F.lit(1).cast("long").alias("n"))),
    )
    counted = met.where(F.size("third") > 0).select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("triangles"))
    counted = snapshot(counted, f"{work}/triangles")
    g.release()

    triangles, n = (F.coalesce(c, F.lit(0)).cast("long") for c in ("triangles", "n"))
    share = F.when(n > 1, triangles / (n * (n - 1) / 2))
    pages = g.names.select("id", "page").join(sizes, "id", "left").join(counted, "id", "left")
    return pages.select("page", n.alias("neighbours"), triangles.alias("triangles"), share.alias("clustering"))
