"""Finding the rows of a wide table whose id is in a long list, without moving the others.

The ids are entered in bitmaps of a fixed total size, which go to every task.
A row whose bit is not set is certainly not in the list.  The few rows whose
bit is set are then joined as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.llm.columns import free_name

#: Bits of all bitmaps together (8 MB); ids beyond that only make the test less selective.
BITS = 1 << 26


def split_by_membership(df: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that may have their ``key`` in ``ids``, and rows that have not.

    ``ids`` has one column.  A null key is in no list.
    """
    slot = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(BITS))
    bucket, bits = free_name(df, "_bucket"), free_name(df, "_bits")
    listed = ids.select(F.col(ids.columns[0]).alias("id")).where("id is not null")
    marks = listed.groupBy(F.bitmap_bucket_number(slot("id")).alias(bucket)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("id"))).alias(bits)
    )
    own = slot(f"`{key}`")
    marked = df.join(F.broadcast(marks), F.bitmap_bucket_number(own) == F.col(bucket), "left")
    likely = F.coalesce(df[f"`{key}`"].isNotNull() & _bit(F.col(bits), F.bitmap_bit_position(own)), F.lit(False))
    columns = [df[f"`{c}`"] for c in df.columns]
    return marked.where(likely).select(columns), marked.where(~likely).select(columns)


def _bit(bits: Column, position: Column) -> Column:
    byte = F.substring(F.hex(F.substr(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 1, 2)
    return F.getbit(F.conv(byte, 16, 10).cast("long"), position % 8) == 1
