"""Streaming over the groups of a table without loading a partition.

``map_groups`` deals rows by a group number, sorts them, and gives Python one
group at a time.  Callers keep groups bounded: ``deal_in_blocks`` splits a
long list into blocks and makes one group of every two blocks, so that all
pairs of the list meet somewhere while no task holds the list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_in_blocks(df: DataFrame, item: str, length: Column, block: int) -> DataFrame:
    """Add ``lo``, ``hi`` (the two blocks of a group) and ``own`` (the row's block).

    ``length`` is the number of rows in the row's list, or more.  A list of up
    to ``block`` rows is one group; a longer one has a group for each pair of
    blocks, and each of its rows appears once for every block.
    """
    blocks = F.greatest(F.ceil(length / F.lit(block)), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64(item, F.lit(17)), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    dealt = df.select("*", own.alias("own"), other)
    return dealt.select(
        *df.columns, "own", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")
    )


def map_groups(df: DataFrame, group: str, fn: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of each value of the 64-bit column ``group``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[pa.Table] = []
        open_key = None
        made: list[pa.Table] = []
        rows = 0

        def close() -> None:
            nonlocal rows
            if open_rows:
                out = fn(pa.concat_tables(open_rows))
                if out is not None and out.num_rows:
                    made.append(out.select(names))
                    rows += out.num_rows
                open_rows.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            keys = batch.column(batch.schema.get_field_index(group)).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for begin, end in zip(cuts, cuts[1:]):
                if keys[begin] != open_key:
                    close()
                    open_key = keys[begin]
                open_rows.append(table.slice(begin, end - begin))
            if rows >= 10_000:
                yield from pa.concat_tables(made).combine_chunks().to_batches()
                made, rows = [], 0
        close()
        if made:
            yield from pa.concat_tables(made).combine_chunks().to_batches()

    return df.repartition(group).sortWithinPartitions(group).mapInArrow(run, schema)


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row reachable from it."""
    n = len(linked)
    root = np.full(n, -1)
    for i in range(n):
        if root[i] >= 0:
            continue
        root[i] = i
        edge = np.array([i])
        while len(edge):
            reached = linked[edge].any(axis=0) & (root < 0)
            edge = np.flatnonzero(reached)
            root[edge] = i
    return root
