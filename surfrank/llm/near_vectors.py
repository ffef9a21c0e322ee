"""Near-duplicate embeddings through a pivot-permutation index.

Reference points (pivots) are drawn from the data.  Every distinct vector is
described by its nearest pivots in order and posted in the inverted list of
each.  Vectors that share enough pivots are compared by exact cosine where
they first meet, so that every link is counted once.

The number of pivots grows with the square root of the number of vectors, so
lists and the work of finding the nearest pivots grow alike.  Lists of any
length are dealt out in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.llm.components import components
from surfrank.llm.groups import deal_in_blocks, local_components, map_groups
from surfrank.session import new_run_dir, snapshot

COSINE = 0.95
NEAREST = 10  # pivots that describe a vector
SHARED = 2  # of them, in common before two vectors are compared
MOST_PIVOTS = 65_536  # bound of the table sent to every task
BLOCK = 1024


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors with a cosine of at least 0.95 are linked.  ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id that
    links reach, and ``kept`` is true for that vector.  A vector that is null,
    empty or zero, or that holds a null or non-finite component, links with
    nothing; so do vectors of different lengths.  A row with a null id takes
    part in no link and is kept.  Other columns are ignored.
    """
    run_dir = new_run_dir(vectors.sparkSession, "near-vectors")
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v")
    )
    usable = F.coalesce(
        F.col("id").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0),
        F.lit(False),
    )
    rows = rows.select("id", F.when(usable, F.col("v")).alias("v"))
    classes = snapshot(
        rows.where("v is not null").groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
        f"{run_dir}/classes",
    )
    compared = snapshot(_compared(classes, _pivots(classes)), f"{run_dir}/links")
    reached = components(compared.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))

    facts = (
        classes.join(links, "rep", "left")
        .join(reached, F.col("rep") == F.col("node"), "left")
        .select(
            "v",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component"),
        )
        .where("n_links > 0")
    )
    component = F.coalesce("component", "id")
    return rows.join(facts, "v", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _pivots(classes: DataFrame) -> dict[int, np.ndarray]:
    """Reference points for each vector length, at most ``MOST_PIVOTS`` in all.

    A hash picks them; of picked vectors that lie close together one stays, so
    that a crowded spot does not take the pivots of the rest.
    """
    sizes = {r[0]: r[1] for r in classes.groupBy(F.size("v")).count().collect()}
    total = sum(sizes.values())
    pivots = {}
    for size, count in sizes.items():
        wanted = max(1, min(MOST_PIVOTS * count // total, max(32, int(4 * math.sqrt(count)))))
        share = min(1.0, 2 * wanted / count)
        at = F.pmod(F.xxhash64("rep", F.lit(5)), F.lit(1 << 30))
        drawn = classes.where((F.size("v") == size) & (at <= int(share * (1 << 30)))).orderBy(at, "rep").limit(2 * wanted)
        picked = [r[0] for r in drawn.select("v").collect()] or [classes.where(F.size("v") == size).first().v]
        pivots[size] = _apart(_unit(np.array(picked)))[:wanted].astype(np.float32)
    return pivots


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _apart(points: np.ndarray) -> np.ndarray:
    """``points`` without those close to an earlier one."""
    chosen = np.empty((0, points.shape[1]))
    for begin in range(0, len(points), 1024):
        part = points[begin : begin + 1024]
        part = part[~((part @ chosen.T) > 0.8).any(axis=1)]
        close = np.tril(part @ part.T > 0.8, -1)
        chosen = np.concatenate([chosen, part[~close.any(axis=1)]])
    return chosen


def _compared(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``rep, links, root``: linked copies per meeting, and a row that it is linked with."""
    sent = classes.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = sent.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("v"))
            sizes = np.diff(column.offsets.to_numpy())
            near: list = [None] * batch.num_rows
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for i in range(0, len(rows), 512):
                    part = rows[i : i + 512]
                    x = _unit(column.take(pa.array(part)).flatten().to_numpy().reshape(len(part), size))
                    closeness = x.astype(np.float32) @ points[size].T
                    k = min(NEAREST, closeness.shape[1])
                    top = np.argpartition(-closeness, k - 1, axis=1)[:, :k]
                    order = np.argsort(-np.take_along_axis(closeness, top, 1), axis=1, kind="stable")
                    for row, found in zip(part, np.take_along_axis(top, order, 1)):
                        near[row] = found + (int(size) << 20)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near, pa.list_(pa.int64()))], names=[*batch.schema.names, "near"]
            )

    described = classes.select("rep", "copies", "v").mapInArrow(
        describe, "rep long, copies long, v array<double>, near array<long>"
    )
    described = snapshot(described, f"{new_run_dir(classes.sparkSession, 'near-vectors')}/described")
    posted = described.select("*", F.explode("near").alias("pivot"))
    lengths = described.select(F.explode("near").alias("pivot")).groupBy("pivot").agg(F.count("*").alias("length"))
    posted = posted.join(F.broadcast(lengths), "pivot")  # at most MOST_PIVOTS rows
    dealt = deal_in_blocks(posted, "rep", F.col("length"), BLOCK)
    dealt = dealt.withColumn("meeting", F.xxhash64("pivot", "lo", "hi"))
    return map_groups(dealt, "meeting", _compare, "rep long, links long, root long")


def _compare(rows: pa.Table) -> pa.Table | None:
    n = rows.num_rows
    if n < 2:
        return None
    column = lambda name: rows.column(name).to_numpy()
    near = rows.column("near").combine_chunks().flatten().to_numpy().reshape(n, -1)
    x = _unit(rows.column("v").combine_chunks().flatten().to_numpy().reshape(n, -1))
    rep, copies, own = column("rep"), column("copies"), column("own")
    across = column("lo")[0] != column("hi")[0]
    pivot = column("pivot")[0]

    i, j = np.nonzero(x @ x.T >= COSINE)
    use = i < j
    if across:  # pairs within a block are compared in the block's own group
        use &= own[i] != own[j]
    i, j = i[use], j[use]
    linked = np.zeros((n, n), bool)
    for begin in range(0, len(i), 1 << 14):
        a, b = i[begin : begin + (1 << 14)], j[begin : begin + (1 << 14)]
        equal = near[a][:, :, None] == near[b][:, None, :]
        common = equal.any(axis=2)
        first = np.where(common, near[a], np.iinfo(np.int64).max).min(axis=1)
        good = (common.sum(axis=1) >= min(SHARED, near.shape[1])) & (first == pivot)
        linked[a[good], b[good]] = True
    linked |= linked.T
    some = linked.any(axis=1)
    if not some.any():
        return None
    return pa.table({"rep": rep[some], "links": (linked @ copies)[some], "root": rep[local_components(linked)[some]]})
