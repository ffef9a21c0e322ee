"""Shared pieces of the streaming jobs.

Exactly-once results come from three built-in mechanisms:

* a file sink records the files of every committed micro-batch in its own
  log, and batch readers of the folder see only committed files, so a
  restarted query neither loses nor duplicates appended rows;
* Spark's state store keeps running aggregates and seen keys in the query's
  checkpoint, so a restart resumes them;
* a table updated by key is a merged table and a few batches since, each in a
  folder named after its batch id; of a batch that ran twice one folder
  counts, and none once the batch is part of the merged table.
"""

from __future__ import annotations

import math
import re
import uuid
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surfrank.session import discard
from surfrank.sources.files import literal

Merge = Callable[[DataFrame], DataFrame]

# Batches after which a table updated by key is merged and written anew.
MERGE_EVERY = 10


def file_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    schema=None,
    file_pattern: Optional[str] = None,
    files_per_batch: Optional[int] = None,
) -> DataFrame:
    """A streaming read of the files in ``folder`` (optionally matching a pattern)."""
    reader = spark.readStream.format(fmt)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    if schema is not None:
        reader = reader.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: Optional[int] = None) -> DataFrame:
    """Stream table ``name`` inside ``tables_dir``, one Parquet file or a folder of them."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A streaming read takes a folder or a pattern; this pattern fits just the table, whichever it is.
    return file_stream(spark, f"{path[:-1]}[t]", "parquet", schema, files_per_batch=files_per_batch)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def append_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", name: Optional[str] = None):
    """Append a stream to a file sink until the available input is processed."""
    writer = (
        stream.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    run_available(writer.start())


def saved_parts(spark: SparkSession, table: str, before: float = math.inf) -> tuple[int, list[str]]:
    """The last batch merged into ``table`` (-1 if none) and the folders that make the table up.

    These are the newest merged table and one folder for each batch since
    (as they were ahead of batch ``before``, if that is given).
    Folders of attempts that broke off, and of batches that ran again after
    they had been merged, are passed over.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return -1, []
    found = {"upto": [], "batch": []}
    for status in files.listStatus(root):
        named = re.fullmatch(r"(upto|batch)=(\d+)-\w+", status.getPath().getName())
        if named and int(named[2]) < before:
            found[named[1]].append((int(named[2]), f"{table}/{named[0]}"))

    def complete(folder: str) -> bool:
        return files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))

    merged, parts = -1, {}
    for number, folder in sorted(found["upto"], reverse=True):
        if complete(folder):
            merged, parts = number, {number: folder}
            break
    for number, folder in sorted(found["batch"]):
        if number > merged and number not in parts and complete(folder):
            parts[number] = folder
    return merged, list(parts.values())


def merge_stream(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    prepare: Merge,
    merge: Merge,
    output_mode: str = "append",
    after: Optional[Callable[[int], None]] = None,
) -> None:
    """Keep ``table`` up to date with ``stream`` until the available input is processed.

    ``prepare`` turns a micro-batch into rows of the table, and ``merge`` makes
    one table of the rows of several.  Every ``MERGE_EVERY`` batches the table
    is merged and written anew, so readers meet fewer than that many batches
    beside it.  What a merge replaces stays until the next one, for readers
    that are still at it; then it is deleted if this run wrote it.
    ``after`` is called with the number of each batch once the table has it.
    """
    spark, written = stream.sparkSession, []

    def save(rows: DataFrame, kind: str, batch_id: int) -> None:
        folder = f"{table}/{kind}={batch_id}-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        written.append((batch_id, folder))

    def merge_parts(batch_id: int) -> None:
        merged, parts = saved_parts(spark, table)
        if batch_id - merged < MERGE_EVERY:
            return
        replaced = [old for old in written if old[0] <= merged and old[1] not in parts]
        save(merge(spark.read.parquet(*map(literal, parts))), "upto", batch_id)
        for old in replaced:
            discard(spark, old[1])
            written.remove(old)

    def update(batch: DataFrame, batch_id: int) -> None:
        save(prepare(batch), "batch", batch_id)
        merge_parts(batch_id)
        if after:
            after(batch_id)

    query = (
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_merged(spark: SparkSession, table: str, schema: str, merge: Merge) -> DataFrame:
    """``table`` as it stands: its merged part with the batches since; empty if there is none."""
    merged, parts = saved_parts(spark, table)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*map(literal, parts))
    return rows if merged >= 0 and len(parts) == 1 else merge(rows)
