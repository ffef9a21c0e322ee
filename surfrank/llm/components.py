"""Connected components of a large link table.

Alternating star contraction: every node hands its larger neighbours to its
smallest one, then its smaller neighbours likewise, until nothing changes.
Each round is two aggregations and joins; no component is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.session import new_run_dir, snapshot


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``a``, ``b``).

    ``component`` is the smallest node reachable.  Links of a node to itself
    and repeated links change nothing; an empty table gives an empty result.
    """
    run_dir = new_run_dir(links.sparkSession, "components")
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = snapshot(pairs, f"{run_dir}/round-0")
    before, turn = _state(pairs), 0
    while before[0]:
        turn += 1
        pairs = snapshot(_small_star(_large_star(pairs)), f"{run_dir}/round-{turn}")
        after = _state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    """Size and order-free digest of the link table, to notice the last round."""
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    pairs = pairs.where("a <> b")
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return moved.unionByName(own).where("a <> b").distinct()
