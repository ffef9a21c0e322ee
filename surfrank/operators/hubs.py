"""Hub and authority scores: good lists name good pages, and good pages are on good lists."""

from __future__ import annotations

import uuid
from typing import Optional

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from surfrank.operators import rank as R
from surfrank.session import new_run_dir, snapshot

# Scores are written and scaled every so many steps. One step multiplies them by the square
# of the number of links at most, so five stay far from the largest double.
UNSCALED = 5


def hub_authority_scores(edges: DataFrame, steps: int = 10) -> DataFrame:
    """``page, authority, hub`` for every page of an edge table ``(src, dst)``.

    All pages start as hubs of score 1.  A step sets each page's authority to
    the summed hub scores of the links to it, then its hub score to the summed
    new authorities of its own links.  Rows with a NULL name are dropped,
    repeated links count each time, and so do links of a page to itself.  The
    squares of each score add up to 1 over all pages.
    """
    work = new_run_dir(edges.sparkSession, "hubs")
    g = R.number_graph(R.link_rows_from_edges(edges), work_dir=f"{work}/graph")
    back = R.reverse(g)
    authorities = hubs = None
    for step in range(steps):
        authorities = _scores(g, hubs)
        if step == steps - 1:
            authorities = _written(authorities, f"{work}/authorities")
        hubs = _scores(back, authorities)
        if step == steps - 1 or step % UNSCALED == UNSCALED - 1:
            hubs = _written(hubs, f"{work}/hubs-{step}")
    back.edges.unpersist()
    g.release()
    both = g.names.select("id", "page")
    for name, scores in (("authority", authorities), ("hub", hubs)):
        length = scores.agg(F.sqrt(F.sum(F.col("rank") * F.col("rank")))).first()[0] or 1.0
        both = both.join(scores.select("id", (F.col("rank") / length).alias(name)), "id", "left")
    return both.select("page", F.coalesce("authority", F.lit(0.0)).alias("authority"), F.coalesce("hub", F.lit(0.0)).alias("hub"))


def _scores(g: R.NumberedGraph, ranks: Optional[DataFrame]) -> DataFrame:
    """``id, rank`` of the pages linked to, summed over their links; all pages pass on 1 without ``ranks``."""
    passed = R.passed_on(g, ranks, 1.0 if ranks is None else None)
    return passed.groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("rank"))


def _written(scores: DataFrame, path: str) -> DataFrame:
    """``scores`` written to ``path`` and scaled to at most 1, so that no number of steps overflows."""
    seen = Observation(f"scores-{uuid.uuid4().hex}")
    written = snapshot(scores.observe(seen, F.max("rank").alias("top")), path)
    return written.select("id", (F.col("rank") / F.lit(seen.get["top"] or 1.0)).alias("rank"))
