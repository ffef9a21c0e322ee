"""Keeping ranks up to date without ranking the web again.

Exact ranks solve ``rank = (1 - d) + d * shares received``.  Beside its rank
every page keeps a rest: how far its equation is from being met.  A page with a
notable rest takes it into its rank and passes its share on to the pages it
links to, whose rests grow.  Where no rest exceeds ``tolerance * (1 - d)``,
every rank lies within ``tolerance`` of itself of the exact one.

New link lists only change the rests of the pages that they or their
forerunners name.  So an update starts there and reaches as far as the change
is felt.  Rests are saved with the ranks, hence errors don't add up over
updates.

A change that is felt by a good part of a large web, like its first ranking, is
not followed from page to page: whole ranking steps then start from the saved
ranks, which moves less for each page.

Lists and ranks are stored in parts by a hash of the page.  A step reads only
the parts of the pages it deals with, and an update adds a layer with the rows
it changed; of several rows of a page, that of the newest layer counts.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators.graph import DAMPING
from surfrank.operators.rank import settled_ranks
from surfrank.session import new_run_dir, snapshot

PARTS = 32  # at most 63
LAYERS = 8  # from so many on, they are merged into one
TOLERANCE = 5e-7
FEW = 10_000  # changes felt by no more pages are always followed from page to page
SHARE = 4  # others as long as one page in so many is reached at most

_LISTS = "page string, links array<string>, layer int, part int"
_RANKS = "page string, rank double, rest double, layer int, part int"


@dataclass(frozen=True)
class SavedRanks:
    """Folders with the layers of link lists and ranks, oldest first."""

    lists: tuple[str, ...] = ()
    ranks: tuple[str, ...] = ()


class _Rows:
    """The rows of a table's layers; its files are listed once."""

    def __init__(self, spark: SparkSession, layers: tuple[str, ...], schema: str):
        self.layers = len(layers)
        if layers:
            self.all = spark.read.schema(schema).option("basePath", _table(layers[0])).parquet(*layers)
        else:
            self.all = spark.createDataFrame([], schema)

    def newest(self, pages: DataFrame | None = None, parts: list[int] | None = None) -> DataFrame:
        """The newest row of every page, or of those that lie in ``parts``, or in the same parts as ``pages``.

        Rows of other pages may be among them.
        """
        rows = self.all
        if pages is not None:
            parts = [r.part for r in pages.select(_part().alias("part")).distinct().collect()]  # PARTS numbers at most
        if parts is not None:
            rows = rows.where(F.col("part").isin(parts))
        fields = [c for c in rows.columns if c not in ("layer", "page", "part")]
        if self.layers < 2:
            return rows.select("page", *fields)
        newest = rows.groupBy("page").agg(F.max(F.struct("layer", *fields)).alias("row"))
        return newest.select("page", *[F.col(f"row.{c}") for c in fields])

    def before(self, layer: int) -> _Rows:
        """The same without ``layer``."""
        earlier = copy(self)
        earlier.all = self.all.where(F.col("layer") < layer)
        return earlier


def _part() -> Column:
    return F.pmod(F.xxhash64("page"), F.lit(PARTS)).cast("int")


def _table(layer: str) -> str:
    """The folder that holds all layers of a table."""
    return layer.rsplit("/", 1)[0]


def _save(rows: DataFrame, layers: tuple[str, ...], new: str, number: int) -> tuple[str, ...]:
    path = f"{_table(layers[0]) if layers else new}/layer={number}"
    rows.withColumn("part", _part()).repartition("part").write.partitionBy("part").parquet(path)
    return (*layers, path)


def current_ranks(spark: SparkSession, saved: SavedRanks) -> DataFrame:
    """``page, rank`` of every page that has a list or is named in one."""
    lists = _Rows(spark, saved.lists, _LISTS).newest()
    present = lists.select("page").unionByName(lists.select(F.explode("links").alias("page"))).distinct()
    return _Rows(spark, saved.ranks, _RANKS).newest().join(present, "page", "left_semi").select("page", "rank")


def update_ranks(spark: SparkSession, saved: SavedRanks, newer: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> SavedRanks:
    """``saved`` brought up to date with ``newer`` lists (``page, links``, one row a page).

    With an empty ``SavedRanks()`` this ranks all pages from nothing.
    """
    work = new_run_dir(spark, "rank-update")
    layer = 1 + max((int(p.rsplit("=", 1)[1]) for p in saved.lists + saved.ranks), default=0)
    newer = snapshot(newer.where("links is not null").select("page", "links"), f"{work}/newer")
    changed = newer.count()
    if not changed:
        return saved
    lists = _save(newer, saved.lists, f"{work}/lists", layer)
    most = max(FEW, _Rows(spark, saved.ranks, _RANKS).all.count() // SHARE)
    state = _followed(spark, saved, lists, newer, layer, most, work, damping, tolerance) if changed <= most else None
    if state is None:
        before = _Rows(spark, saved.ranks, _RANKS).newest() if saved.ranks else None
        state = settled_ranks(_Rows(spark, lists, _LISTS).newest(), before, tolerance * (1 - damping), damping)
        updated = SavedRanks(lists, _save(state, (), f"{work}/ranks", layer))
    else:
        updated = SavedRanks(lists, _save(state, saved.ranks, f"{work}/ranks", layer))
    if len(lists) < LAYERS:
        return updated
    return _merged(spark, updated, work, layer)


def _followed(
    spark: SparkSession, saved: SavedRanks, lists: tuple[str, ...], newer: DataFrame, layer: int, most: int, work: str, damping: float, tolerance: float
) -> DataFrame | None:
    """``page, rank, rest`` of the pages that the ``newer`` lists reach, or None if they are more than ``most``."""
    # What the changed pages passed on by their old lists is taken back and given by the new ones.
    ranked, listed = _Rows(spark, saved.ranks, _RANKS), _Rows(spark, lists, _LISTS)
    old = listed.before(layer).newest(newer).join(newer.select("page"), "page", "left_semi")
    held = ranked.newest(newer).select("page", "rank")
    given = lambda rows, sign: _shares(rows.join(held, "page").select("page", "links", (F.col("rank") * sign).alias("sent")), damping)
    moved = given(newer, 1.0).unionByName(given(old, -1.0))
    named = newer.select("page", F.lit(0.0).alias("rest")).unionByName(newer.select(F.explode("links").alias("page"), F.lit(0.0).alias("rest")))
    rests = snapshot(moved.unionByName(named).groupBy("page").agg(F.sum("rest").alias("rest")), f"{work}/moved")
    known = ranked.newest(rests).withColumnRenamed("rest", "before")
    fresh = F.when(F.col("before").isNull(), 1 - damping).otherwise(F.col("before"))
    state = rests.join(known, "page", "left").select("page", F.coalesce("rank", F.lit(0.0)).alias("rank"), (F.col("rest") + fresh).alias("rest"))

    turn, open_ = 0, F.abs("rest") > tolerance * (1 - damping)
    while True:
        # Which parts hold pages with a notable rest, and pages that the change reached just now, as sets of bits.
        in_part = lambda condition: F.coalesce(F.bit_or(F.when(condition, F.call_function("shiftleft", F.lit(1).cast("long"), _part()))), F.lit(0).cast("long"))
        state = snapshot(state, f"{work}/state-{turn}")
        *bits, pages = state.agg(in_part(open_), in_part(F.col("rank").isNull()), F.count("*")).first()
        if pages > most:
            return None
        pushed, reached = ([i for i in range(PARTS) if b >> i & 1] for b in bits)
        turn += 1
        if reached:
            new = state.where("rank is null").select("page", F.col("rest").alias("brought"))
            found = ranked.newest(parts=reached).join(new, "page").select("page", "rank", (F.col("rest") + F.col("brought")).alias("rest"))
            state = state.where("rank is not null").unionByName(found)
        elif pushed:
            pushing = state.where(open_).select("page", F.col("rest").alias("sent"))
            brought = _shares(listed.newest(parts=pushed).join(pushing, "page"), damping).groupBy("page").agg(F.sum("rest").alias("brought"))
            settled = state.select(
                "page", (F.col("rank") + F.when(open_, F.col("rest")).otherwise(0.0)).alias("rank"), F.when(open_, 0.0).otherwise(F.col("rest")).alias("rest")
            )
            rest = F.coalesce("rest", F.lit(0.0)) + F.coalesce("brought", F.lit(0.0))
            state = settled.join(brought, "page", "full").select("page", "rank", rest.alias("rest"))
        else:
            return state


def _merged(spark: SparkSession, saved: SavedRanks, work: str, layer: int) -> SavedRanks:
    lists = _save(_Rows(spark, saved.lists, _LISTS).newest(), (), f"{work}/merged-lists", layer)
    return SavedRanks(lists, _save(_Rows(spark, saved.ranks, _RANKS).newest(), (), f"{work}/merged-ranks", layer))


def _shares(rows: DataFrame, damping: float) -> DataFrame:
    """``page, rest``: what ``sent`` of each page brings to every element of its ``links``."""
    share = F.col("sent") * damping / F.size("links")
    return rows.where(F.size("links") > 0).select(F.explode("links").alias("page"), share.alias("rest"))
