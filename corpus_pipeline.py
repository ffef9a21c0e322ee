"""The training-corpus pipeline: five stages from raw documents to a mixed sample.

Every stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.benchmark_overlap import decontaminate
from surfrank.llm.language import in_known_languages
from surfrank.llm.mixing import KEPT, mix, topic_of
from surfrank.llm.near_documents import without_near_duplicates
from surfrank.llm.quality import learn_abusive_words, of_good_quality
from surfrank.plans.tables import load
from surfrank.session import new_run_dir, snapshot


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return of_good_quality(docs, abuse=learn_abusive_words(docs, load(spark, tables_dir, "labels")))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents close to one of the corpus's languages."""
    return in_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark text."""
    return decontaminate(docs, load(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample with flatter shares of sources; languages and topics keep theirs."""
    keys = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}
    return mix(docs, keys, flatten=["source"], budget=KEPT).where("sampled").drop("sampled")


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark overlap", no_benchmark_text),
    ("mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = load(spark, tables_dir, "documents")
    run_dir = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = snapshot(stage(spark, docs, tables_dir), f"{run_dir}/stage-{number}")
    return docs
