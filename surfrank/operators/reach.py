"""How far from given pages others lie: clicks from a home page, trust from trusted pages.

Both run on a numbered graph (:func:`surfrank.operators.rank.number_graph`),
whose edges stay in place while small ``(id, ...)`` rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.operators import graph as G
from surfrank.operators import rank as R
from surfrank.session import new_run_dir, snapshot


def click_depths(lists: DataFrame, home: str) -> DataFrame:
    """``page, depth, via``: the fewest clicks from ``home`` to each page, and the page before it.

    ``lists`` holds ``(page, links)`` rows.  ``depth`` is NULL for pages that
    no chain of links reaches.  Of several pages before it on shortest ways,
    ``via`` is the first on UTF-8 bytes.

    Each round follows the links of the pages found in the round before, so
    there are as many rounds as the deepest page has clicks, and every edge is
    followed once.  The names of the pages before are looked up at the end.
    """
    spark = lists.sparkSession
    work = new_run_dir(spark, "depths")
    links, _ = R.link_rows_from_lists(lists)
    g = R.number_graph(links, lists.select("page"), work_dir=f"{work}/graph")

    found = [f"{work}/depth-0"]
    newest = snapshot(g.names.where(F.col("page") == home).select("id", F.lit(0).alias("depth")), found[0])
    while not newest.isEmpty():
        known = spark.read.schema(newest.schema).parquet(*found)
        targets = g.edges.join(R.at_edges(g, newest.select("id")), ["src", "salt"]).select(F.col("dst").alias("id"))
        fresh = targets.distinct().join(known, "id", "left_anti")
        found.append(f"{work}/depth-{len(found)}")
        newest = snapshot(fresh.select("id", F.lit(len(found) - 1).alias("depth")), found[-1])

    # A page's depth is one more than the least depth among the pages linking to it.
    known = spark.read.schema(newest.schema).parquet(*found).join(g.names.select("id", "page"), "id")
    way = F.struct((F.col("depth") + 1).alias("depth"), F.col("page").alias("via"))
    ways = g.edges.join(R.at_edges(g, known), ["src", "salt"]).groupBy(F.col("dst").alias("id")).agg(F.min(way).alias("way"))
    elsewhere = F.col("page") != home
    depths = g.names.join(ways, "id", "left").select(
        "page",
        F.when(elsewhere, F.col("way.depth")).otherwise(0).alias("depth"),
        F.when(elsewhere, F.col("way.via")).alias("via"),
    )
    depths = snapshot(depths, f"{work}/depths")
    g.release()
    return depths


def trust(g: R.NumberedGraph, trusted: Column, steps: int = 10, damping: float = G.DAMPING) -> DataFrame:
    """``id, trust`` of the pages that trust reaches within ``steps`` steps.

    ``trusted`` is a condition on the graph's names.  Trusted pages start at
    1.0 and get ``1 - damping`` anew in every step; other pages hold only
    what links bring them.
    """
    work = new_run_dir(g.names.sparkSession, "trust")
    held = source = snapshot(g.names.where(trusted).select("id", F.lit(1.0).alias("rank")), f"{work}/step-0")
    for k in range(1, steps + 1):
        brought = R.passed_on(g, held, None).select(F.col("dst").alias("id"), (F.col("c") * damping).alias("rank"))
        anew = source.select("id", F.lit(1.0 - damping).alias("rank"))
        held = brought.unionByName(anew).groupBy("id").agg(F.sum("rank").alias("rank"))
        if k == steps or k % R.CHECKPOINT_INTERVAL == 0:
            held = snapshot(held, f"{work}/step-{k}")
    return held.withColumnRenamed("rank", "trust")
