"""Many ranking steps over numbered pages that live in blocks.

Every page belongs to a block, together with its links.  In a step a block
adds up what its links bring to each page they name and sends these sums to the
blocks of those pages.  Which pages a block names in another never changes, so
their numbers are exchanged once, in order, and from then on only the sums move.

A page with more links than a block should hold has copies in several blocks,
each with some of its links; all copies are sent the same sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Page numbers may end in zeros; their remainders by a prime still differ.
_PRIME = 1_000_003

_PAGES, _LINKS = -2, -1  # stand for the sender in the rows that a block keeps of its own
_LAID = "block int, sender int, pages binary, counts binary, ends binary, shares binary, routes array<binary>"
_SENT = "block int, sender int, sums binary, figures array<double>"
_RANKS = "id long, rank double, before double, figures array<double>"

FIGURES = ("pages", "total", "l1", "largest", "relative")


@dataclass(frozen=True)
class Step:
    """How a page's new rank follows from the ``inbound`` sum; with ``prune``, pages without one lose theirs."""

    damping: float
    prune: bool = False

    @property
    def absent(self) -> float:
        """The rank of a page that no share reaches."""
        return 0.0 if self.prune else 1.0 - self.damping

    def __call__(self, inbound: np.ndarray) -> np.ndarray:
        return np.where(inbound > 0, (1.0 - self.damping) + self.damping * inbound, self.absent)


class Blocks:
    """The links of a graph laid out in ``count`` blocks.

    ``names`` holds ``id, listed, total`` of all pages, ``links`` the rows
    ``src, salt, dst, share``, repeated ones included; a share is divided by
    its source's ``total``.  ``splits`` gives the number of copies of the
    pages that have several, fewer than ``count``.
    """

    def __init__(self, names: DataFrame, links: DataFrame, splits: DataFrame, count: int):
        self.count = count
        self.splits = splits
        copies = {r.src: r.splits for r in splits.collect()}
        block = F.pmod(F.col("src") % _PRIME + F.col("salt"), F.lit(count)).cast("int").alias("block")
        dealt = links.select(block, "src", "dst", "share").repartition(count, "block")
        merged = dealt.groupBy("block", "src", "dst").agg(F.sum("share").alias("share"))
        pages = self._at_blocks(names.select("id", "listed", "total"))
        laid = merged.groupBy("block").applyInArrow(_links_of_block(count, copies), _LAID)
        laid = laid.unionByName(pages.groupBy("block").applyInArrow(_pages_of_block, _LAID))
        # Counted before a step is planned: only then is the layout known to be in place.
        self.laid = laid.repartition(count, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)
        self.laid.count()

    def release(self) -> None:
        self.laid.unpersist()

    def _at_blocks(self, rows: DataFrame) -> DataFrame:
        """``rows`` of pages (column ``id``) at the blocks of all copies of each page."""
        copies = F.explode(F.sequence(F.lit(0), F.coalesce("splits", F.lit(1)) - 1)).alias("copy")
        moved = rows.join(F.broadcast(self.splits.withColumnRenamed("src", "id")), "id", "left").select(*rows.columns, copies)
        block = F.pmod(F.col("id") % _PRIME + F.col("copy"), F.lit(self.count)).cast("int").alias("block")
        return moved.select(block, *rows.columns).repartition(self.count, "block")

    def run(self, ranks: Optional[DataFrame], missing: float, steps: int, step: Step) -> DataFrame:
        """``id, rank, before, figures`` after some steps from ``ranks`` (``id, rank``), to be written before it is used.

        ``before`` is the rank one step earlier.

        Pages without a row in ``ranks`` start from ``missing``.  Without
        ``ranks``, those that are listed start from 1 and others hold nothing.
        Pages that no share reaches have no row in the result.  One row a
        block, without ``id``, has the ``FIGURES`` of every step in a row.
        """
        home = self.laid.groupBy("block")
        if ranks is None:
            sent = home.applyInArrow(_first_sent(self.count), _SENT)
        else:
            sent = self._at_blocks(ranks.select("id", "rank")).groupBy("block").cogroup(home).applyInArrow(_sent_from(self.count, missing), _SENT)
        for k in range(1, steps + 1):
            last = k == steps
            arrived = sent.repartition(self.count, "block").groupBy("block").cogroup(home)
            sent = arrived.applyInArrow(_stepped(self.count, step, last), _RANKS if last else _SENT)
        return sent


def _table(rows: list, schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _pages_of_block(key, table):
    order = np.argsort(_column(table, "id"))
    ids, listed, totals = (_column(table, name)[order] for name in ("id", "listed", "total"))
    row = {"block": key[0].as_py(), "sender": _PAGES, "pages": ids.tobytes(), "counts": listed.astype(np.int32).tobytes()}
    return _table([row | {"shares": totals.astype(float).tobytes()}], _LAID)


def _links_of_block(count: int, copies: dict):
    def run(key, table):
        here = key[0].as_py()
        src, dst = _column(table, "src"), _column(table, "dst")
        order = np.argsort(src, kind="stable")
        sources, counts = np.unique(src, return_counts=True)
        named, ends = np.unique(dst[order], return_inverse=True)
        blocks, which = named % _PRIME % count, np.arange(len(named))
        for page, n in copies.items():
            at = np.searchsorted(named, page)
            if at < len(named) and named[at] == page:
                blocks = np.append(blocks, (page % _PRIME + np.arange(1, n)) % count)
                which = np.append(which, np.full(n - 1, at))
        routes = [np.sort(which[blocks == b]).astype(np.int32) for b in range(count)]
        own = {"block": here, "sender": _LINKS, "pages": sources.tobytes(), "counts": counts.astype(np.int32).tobytes()}
        own |= {"ends": ends.astype(np.int32).tobytes(), "shares": _column(table, "share")[order].tobytes()}
        rows = [own | {"routes": [r.tobytes() for r in routes]}]
        rows += [{"block": b, "sender": here, "pages": named[r].tobytes()} for b, r in enumerate(routes) if len(r)]
        return _table(rows, _LAID)

    return run


class _Block:
    """One block's pages, its links and the pages that other blocks name in it."""

    def __init__(self, key, count: int, laid: pa.Table):
        self.number, self.rows = key[0].as_py(), {row["sender"]: row for row in laid.to_pylist()}
        pages = self.rows[_PAGES]
        self.ids = np.frombuffer(pages["pages"], np.int64)
        self.listed = np.frombuffer(pages["counts"], np.int32) > 0
        self.totals = np.frombuffer(pages["shares"])
        self.first = self.ids % _PRIME % count == self.number  # not a further copy

    def places(self, sender: int) -> np.ndarray:
        return np.searchsorted(self.ids, np.frombuffer(self.rows[sender]["pages"], np.int64))

    def sent(self, ranks: np.ndarray, held: np.ndarray, figures: list) -> pa.Table:
        """The sums for all blocks, and ``held``, the ranks to compare the next ones with."""
        rows = [{"block": self.number, "sender": _PAGES, "sums": held.tobytes(), "figures": figures}]
        if links := self.rows.get(_LINKS):
            at = self.places(_LINKS)
            passed = np.repeat(ranks[at] / self.totals[at], np.frombuffer(links["counts"], np.int32))
            sums = np.bincount(np.frombuffer(links["ends"], np.int32), passed * np.frombuffer(links["shares"]))
            routes = (np.frombuffer(route, np.int32) for route in links["routes"])
            rows += [{"block": b, "sender": self.number, "sums": sums[r].tobytes()} for b, r in enumerate(routes) if len(r)]
        return _table(rows, _SENT)


def _first_sent(count: int):
    def run(key, laid):
        block = _Block(key, count, laid)
        ranks = block.listed.astype(float)
        return block.sent(ranks, ranks, [])

    return run


def _sent_from(count: int, missing: float):
    def run(key, ranks, laid):
        block = _Block(key, count, laid)
        held = np.full(len(block.ids), missing)
        held[np.searchsorted(block.ids, _column(ranks, "id"))] = _column(ranks, "rank")
        return block.sent(held, held, [])

    return run


def _stepped(count: int, step: Step, last: bool):
    def run(key, arrived, laid):
        block = _Block(key, count, laid)
        inbound = np.zeros(len(block.ids))
        for row in sorted(arrived.to_pylist(), key=lambda row: row["sender"]):
            sums = np.frombuffer(row["sums"])
            if row["sender"] == _PAGES:
                before, figures = sums, row["figures"]
            else:
                inbound[block.places(row["sender"])] += sums
        ranks = step(inbound)
        new, change = ranks[block.first], np.abs(ranks - before)[block.first]
        relative = change[new > 0] / new[new > 0]
        figures = [*figures, np.count_nonzero(new), new.sum(), change.sum(), change.max(initial=0), relative.max(initial=0)]
        if not last:
            return block.sent(ranks, ranks, figures)
        reached = block.first & (inbound > 0)
        ids = pa.concat_arrays([pa.array(block.ids[reached]), pa.nulls(1, pa.int64())])
        ranks, before = (pa.concat_arrays([pa.array(x[reached]), pa.nulls(1, pa.float64())]) for x in (ranks, before))
        kind = pa.list_(pa.float64())
        figures = pa.concat_arrays([pa.nulls(len(ids) - 1, kind), pa.array([figures], kind)])
        return pa.table({"id": ids, "rank": ranks, "before": before, "figures": figures})

    return run
