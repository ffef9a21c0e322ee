"""Near-duplicate documents by an inverted join on signature coordinates.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of at least 0.75; a document's component is everything
that links reach.  The work runs in these steps:

1. Every document gets its shingle-set size, a 128-bit digest of the set, and
   a signature of 32 minimum hashes.  Documents with equal sets form a class,
   and one of each class goes on.
2. Every class is posted under its coordinate-value pairs.  Pairs that no
   other class has are skipped.  A class that shares fewer coordinates than
   the match threshold is done; the others stay only in their rarest lists,
   so many that two classes above the threshold must meet in one of them.
3. In each list the collisions of whole signatures are counted, and a pair is
   retained where it first meets, if it has enough of them.
4. Retained classes are compared on their full shingle sets.  What leaves a
   task is a spanning forest of the links, never all pairs.

Lists of any length are dealt out in blocks.  A pair of similarity 0.75 has
fewer than 14 equal coordinates of 32 once in about 40,000 cases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.llm.columns import annotate, mix, shingle_hashes
from surfrank.llm.components import components
from surfrank.llm.membership import split_by_membership
from surfrank.llm.groups import deal_in_blocks, local_components, map_groups
from surfrank.session import new_run_dir, snapshot

WIDTH = 5
PERCENT = 75
COORDINATES = 32
MATCHES = 14
BLOCK = 256

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACE = np.arange(COORDINATES, dtype=np.int64) << 32
_NONE = np.iinfo(np.int64).max


def signature(shingles: np.ndarray) -> np.ndarray:
    """One number per coordinate: its place and the least 32-bit hash over the set."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 1 << 15):
        part = shingles[i : i + (1 << 15)]
        for k in range(COORDINATES):
            least[k] = min(least[k], (part * _SEEDS[k]).min())
    return (mix(least) >> np.uint64(32)).astype(np.int64) | _PLACE


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, ``kept`` is true
    for that document.  Null texts and texts without words have no shingles
    and stand alone; a text of fewer than five words is one shingle.  Rows
    that repeat an id get equal results.  A null id has a null component and
    is kept.  Other columns of ``docs`` are ignored.
    """
    run_dir = new_run_dir(docs.sparkSession, "near-documents")
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = snapshot(_signed(docs), f"{run_dir}/signatures")

    classes = (
        signed.where("n > 0 and id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("rep"), F.first("sig").alias("sig"), F.count("*").alias("copies"))
    )
    classes = snapshot(classes, f"{run_dir}/classes")
    retained = snapshot(_retained(_postings(classes)), f"{run_dir}/retained")
    reached = components(_links(docs, retained))

    copies = classes.where("copies > 1").select("set_a", "set_b", "rep")
    own = signed.drop("sig").join(copies, ["set_a", "set_b"], "left").withColumn("node", F.coalesce("rep", "id"))
    component = F.coalesce("component", "node")
    return own.join(reached, "node", "left").select(
        F.col("id").alias(doc_id),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component; all its columns stay.

    Of rows that repeat an id one stays; rows with a null id all stay.
    """
    found = snapshot(near_duplicates(docs, doc_id, text), f"{new_run_dir(docs.sparkSession, 'near-documents')}/found")
    found = found.select(F.col(doc_id).alias("id"), "kept")
    repeated = found.where("kept and id is not null").groupBy("id").count().where("count > 1").select("id")
    some, rest = split_by_membership(docs, doc_id, found.where(~F.col("kept")).select("id").unionByName(repeated))
    same = lambda ids: some[f"`{doc_id}`"] == ids["id"]
    dropped = found.where(~F.col("kept")).select("id").distinct()
    some = some.join(dropped, same(dropped), "left_anti")
    return rest.unionByName(some.dropDuplicates([doc_id]))


def _signed(docs: DataFrame) -> DataFrame:
    fields = [
        T.StructField("n", T.LongType()),
        T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()),
        T.StructField("sig", T.ArrayType(T.LongType())),
    ]

    def start():
        def compute(texts):
            rows = []
            for text in texts:
                s = shingle_hashes(text or b"", WIDTH)
                if len(s):
                    a, b = s.sum(dtype=np.uint64), mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64)
                    rows.append((len(s), int(a.astype(np.int64)), int(b.astype(np.int64)), signature(s)))
                else:
                    rows.append((0, 0, 0, None))
            return list(zip(*rows)) if rows else [[], [], [], []]

        return compute

    return annotate(docs, "text", ["id"], fields, start)


def _postings(classes: DataFrame) -> DataFrame:
    """Each class in the lists of its rarest shared coordinate-value pairs.

    ``place`` orders all lists by length and names them; ``places`` has a
    class's shared coordinates in that order.
    """
    coordinates = classes.select("rep", F.explode("sig").alias("pair"))
    lists = coordinates.groupBy("pair").agg(F.count("*").alias("length")).where("length > 1")
    place = F.shiftleft(F.least("length", F.lit(2**26 - 1)), 37) + F.col("pair")
    shared = coordinates.join(lists, "pair").select("rep", "length", place.alias("place"))
    ordered = (
        shared.groupBy("rep")
        .agg(F.sort_array(F.collect_list(F.struct("place", "length"))).alias("at"))
        .where(F.size("at") >= MATCHES)
    )
    prefix = F.slice("at", F.lit(1), F.size("at") - (MATCHES - 1))
    return ordered.select("rep", F.col("at.place").alias("places"), F.explode(prefix).alias("list")).select(
        "rep", "places", "list.place", "list.length"
    )


def _retained(postings: DataFrame) -> DataFrame:
    """``meeting, rep``: the groups in which a class has a partner above the match threshold."""
    dealt = deal_in_blocks(postings, "rep", F.col("length"), BLOCK)
    dealt = dealt.select("rep", "places", "place", F.xxhash64("place", "lo", "hi").alias("meeting"))
    return map_groups(dealt, "meeting", _count_collisions, "meeting long, rep long")


def _count_collisions(rows: pa.Table) -> pa.Table | None:
    n = rows.num_rows
    if n < 2:
        return None
    places = rows.column("places").combine_chunks()
    sizes = np.diff(places.offsets.to_numpy())
    flat = places.flatten().to_numpy()
    at = np.full((n, COORDINATES), -1, np.int64)
    at[np.repeat(np.arange(n), sizes), (flat >> 32) & (COORDINATES - 1)] = flat
    here = rows.column("place").to_numpy()
    met = np.zeros(n, bool)
    step = max(1, (1 << 20) // (n * COORDINATES))
    for i in range(0, n, step):
        mine = at[i : i + step, None, :]
        equal = (mine == at[None, :, :]) & (mine >= 0)
        first = np.where(equal, mine, _NONE).min(axis=2)
        pair = (equal.sum(axis=2) >= MATCHES) & (first == here[i : i + step, None])
        pair[np.arange(len(pair)), np.arange(i, i + len(pair))] = False
        met[i : i + step] |= pair.any(axis=1)
        met |= pair.any(axis=0)
    return rows.filter(pa.array(met)) if met.any() else None


def _links(docs: DataFrame, retained: DataFrame) -> DataFrame:
    """Links ``a, b`` that span the same components as all links between classes."""

    def start():
        return lambda texts: [[shingle_hashes(t or b"", WIDTH).view(np.int64) for t in texts]]

    wanted, _ = split_by_membership(docs, "id", retained.select("rep"))
    shingles = annotate(wanted, "text", ["id"], [T.StructField("shingles", T.ArrayType(T.LongType()))], start)
    rows = retained.join(shingles, retained.rep == shingles.id).select("meeting", "rep", "shingles")
    return map_groups(rows, "meeting", _span_links, "a long, b long")


def _span_links(rows: pa.Table) -> pa.Table | None:
    n = rows.num_rows
    if n < 2:
        return None
    lists = rows.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    common = shared_counts(lists.flatten().to_numpy(), np.repeat(np.arange(n), sizes), n)
    linked = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
    ids = rows.column("rep").to_numpy()
    root = local_components(linked)
    far = root != np.arange(n)
    return pa.table({"a": ids[far], "b": ids[root[far]]}) if far.any() else None


def shared_counts(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values every two of ``n`` sets have in common, by matrix products."""
    distinct, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    column, owner = number[column[use]], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float64)
    width = max(64, (1 << 22) // n)
    for begin in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [begin, begin + width])
        has = np.zeros((n, width), np.float32)
        has[owner[lo:hi], column[lo:hi] - begin] = 1
        common += has @ has.T
    return common.astype(np.int64)
