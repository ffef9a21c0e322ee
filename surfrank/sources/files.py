"""Small file-system checks done through Spark's own readers.

They work for any filesystem Spark can read (HDFS, object stores, local)
without reaching into the JVM.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class OutputExists(FileExistsError):
    """A job was pointed at an output folder that already exists."""


def literal(path: str) -> str:
    """``path`` for Spark's readers, which take some characters for patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder has exactly this ``path``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        reader.load(literal(path)).select("path").limit(0).collect()
        return True
    except AnalysisException as error:
        if _missing(error):
            return False
        raise


def require_new(spark: SparkSession, path: str) -> None:
    """Refuse to write into an existing output folder."""
    if path_exists(spark, path):
        raise OutputExists(f"output folder already exists: {path}")


def read_text_or_empty(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Lines of the files in ``folder`` that match ``pattern``; empty when none does."""
    try:
        return spark.read.text(f"{literal(folder)}/{pattern}")
    except AnalysisException as error:
        if _missing(error):
            return spark.createDataFrame([], "value string")
        raise


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Set bad input lines aside as JSON records ``{line, problem}``."""
    rejects.write.mode("errorifexists").json(path)
