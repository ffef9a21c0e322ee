"""The shape of a link graph: its core, what leads into it and what it leads to.

The core is the largest strongly connected set of pages.  All such sets are
looked for at once.  Every page takes the highest number among the pages that
reach it; those with one number and a way back to the page that number
belongs to are a connected set.  The others are searched again, each group of
equal numbers by itself, as long as a group could hold a larger set than the
largest found.  Well-linked pages have high numbers, so the core of a web is
found in the first turn.

Edges stay in place, forwards and backwards; only rows of pages move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.operators import rank as R
from surfrank.session import new_run_dir, snapshot


def bow_tie_regions(edges: DataFrame) -> DataFrame:
    """``page, region`` for every page of an edge table ``(src, dst)``.

    ``region`` is ``core``, ``in`` for other pages that reach the core,
    ``out`` for other pages that it reaches, and ``other``.  Of several
    largest connected sets, the core is the one with the first page on UTF-8
    bytes.  Rows with a NULL name are dropped; repeated links and links of a
    page to itself change nothing.
    """
    work = new_run_dir(edges.sparkSession, "regions")
    g = R.number_edges(edges, work_dir=f"{work}/graph")
    back = R.reverse(g)
    core = _core(g, back, work)
    out = _reached(g, core, f"{work}/out").withColumn("out", F.lit(True))
    into = _reached(back, core, f"{work}/in").withColumn("into", F.lit(True))
    both = g.names.select("id", "page").join(out, "id", "left").join(into, "id", "left")
    region = F.when(F.col("out") & F.col("into"), "core").when(F.col("into"), "in").when(F.col("out"), "out").otherwise("other")
    regions = snapshot(both.select("page", region.alias("region")), f"{work}/regions")
    back.edges.unpersist()
    g.release()
    return regions


def _pushed(g: R.NumberedGraph, rows: DataFrame) -> DataFrame:
    """``rows`` of pages, handed on to the pages they link to."""
    carried = [c for c in rows.columns if c != "id"]
    return g.edges.join(R.at_edges(g, rows), ["src", "salt"]).select(F.col("dst").alias("id"), *carried)


def _reached(g: R.NumberedGraph, start: DataFrame, path: str) -> DataFrame:
    """``id`` of the pages in ``start`` and all that chains of links reach from them."""
    found = [f"{path}-0"]
    newest = snapshot(start.select("id"), found[0])
    while not newest.isEmpty():
        known = newest.sparkSession.read.schema(newest.schema).parquet(*found)
        found.append(f"{path}-{len(found)}")
        newest = snapshot(_pushed(g, newest).distinct().join(known, "id", "left_anti"), found[-1])
    return newest.sparkSession.read.schema(newest.schema).parquet(*found)


def _core(g: R.NumberedGraph, back: R.NumberedGraph, work: str) -> DataFrame:
    """``id`` of the pages of the largest strongly connected set."""
    # Only pages with links in and out can be in a set with others.  Their numbers order
    # them by the magnitude of their links, then by id (which leaves the top bits free).
    linked_from = g.edges.where("src <> dst").groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_links"))
    size = F.floor(F.log2(F.least("in_links", "n") + 1)).cast("long")
    own = F.shiftleft(size, 57).bitwiseOR(F.col("id")).alias("own")
    pages = g.names.where("n > 0").join(linked_from, "id").select("id", own, F.lit(0).cast("long").alias("region"))
    pages = snapshot(pages, f"{work}/linked")

    largest, sets, turn = 1, [], 0
    while not pages.isEmpty():
        turn += 1
        colours = _highest_before(g, pages.withColumn("colour", F.col("own")), f"{work}/colours-{turn}")
        held = _with_a_way_back(back, colours, f"{work}/sets-{turn}")
        sizes = held.groupBy("colour").count()
        largest = max(largest, sizes.agg(F.max("count")).first()[0] or 0)
        sets.append(held.join(sizes.where(F.col("count") == largest), "colour").select("id", "colour", "count"))
        rest = colours.join(held, "id", "left_anti").select("id", "own", F.col("colour").alias("region"))
        big = rest.groupBy("region").count().where(F.col("count") >= max(2, largest)).select("region")
        pages = snapshot(rest.join(big, "region"), f"{work}/linked-{turn}")

    names = g.names.select("id", "page")
    if largest == 1:  # every page is a set of its own
        return names.orderBy("page").limit(1).select("id")
    candidates = sets[0]
    for more in sets[1:]:
        candidates = candidates.unionByName(more)
    candidates = candidates.where(F.col("count") == largest)
    first = candidates.join(names, "id").groupBy("colour").agg(F.min("page").alias("page")).orderBy("page").limit(1)
    return candidates.join(first.select("colour"), "colour").select("id")


def _highest_before(g: R.NumberedGraph, pages: DataFrame, path: str) -> DataFrame:
    """``pages`` with ``colour`` raised to the highest of all pages of the region that reach each."""
    newest, turn = pages, 0
    while True:
        brought = _pushed(g, newest.select("id", "region", "colour")).groupBy("id", "region").agg(F.max("colour").alias("brought"))
        raised = pages.join(brought, ["id", "region"], "left").select(
            "id", "own", "region", F.greatest("colour", "brought").alias("colour"), (F.col("brought") > F.col("colour")).alias("moved")
        )
        moved = snapshot(raised, f"{path}-{turn}")
        pages, newest, turn = moved.drop("moved"), moved.where("moved"), turn + 1
        if newest.isEmpty():
            return pages


def _with_a_way_back(back: R.NumberedGraph, colours: DataFrame, path: str) -> DataFrame:
    """``id, colour`` of the pages from which the page that gave the colour is reached within it."""
    found = [f"{path}-0"]
    newest = snapshot(colours.where("own = colour").select("id", "colour"), found[0])
    alike = colours.select("id", "colour")
    while not newest.isEmpty():
        known = newest.sparkSession.read.schema(newest.schema).parquet(*found)
        found.append(f"{path}-{len(found)}")
        fresh = _pushed(back, newest).distinct().join(alike, ["id", "colour"]).join(known, "id", "left_anti")
        newest = snapshot(fresh.select("id", "colour"), found[-1])
    return newest.sparkSession.read.schema(newest.schema).parquet(*found)
