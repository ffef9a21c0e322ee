"""Session-level helpers: where jobs may write, and how long lineages are cut.

Intermediate results and job outputs that the library creates on its own go
under the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster names a shared, reliable filesystem.  The library never falls back to a
machine-local temporary folder: a folder on one executor's disk would be lost
with that executor.
"""

from __future__ import annotations

import re
import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs shared storage but the session names none."""


_fallback_dir: Optional[str] = None

_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_shared_dir_when_unset(path: str) -> None:
    """Name a folder for local sessions that set no ``spark.checkpoint.dir``.

    A session's own setting always wins, and a session on a cluster never uses
    the folder, because its executors could not see it.
    """
    global _fallback_dir
    _fallback_dir = path


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, registering it if needed.

    The setting is read from the running context first, then from the
    ``spark.checkpoint.dir`` configuration.  A directory found only in the
    configuration is registered with the context so that ``checkpoint()``
    uses it too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        configured = _fallback_dir
    if not configured:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "iterative jobs checkpoint there and file jobs keep their outputs there"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder path under the shared directory."""
    return f"{shared_dir(spark)}/surfrank-runs/{job}-{uuid.uuid4().hex}"


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting its lineage.

    This is how iterative jobs bound their plans: one job (an eager
    checkpoint takes two), and a lost executor costs a re-read of the
    written table instead of a recomputation of everything before it.
    ``path`` should lie under :func:`shared_dir`.  Shuffle files of the job are
    deleted as soon as the table is written, since nothing reads them again.
    """
    conf = df.sparkSession.conf
    before = conf.get(_DELETE_SHUFFLES)
    conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(_DELETE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that :func:`snapshot` wrote in this run and that nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
