"""One job per corpus operator, over the tables in a folder.

``documents``   ``doc_id, text, lang, source``
``embeddings``  ``vec_id, embedding``
``pages``       ``page_id, url, html``
``benchmark``   ``item_id, text``
``labels``      ``doc_id, toxic``
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm import benchmark_overlap as overlap
from surfrank.llm import collocations, language, mixing, near_documents, near_vectors, quality, suffix_tree
from surfrank.llm import token_files, tokens, url_filter, web_archive
from surfrank.plans.tables import load
from surfrank.session import new_run_dir

#: Closes every document in files of token ids.
END_OF_DOCUMENT = 1

#: What the URL policy allows and blocks.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.held_out("doc_id", 4))
    model = language.fit_languages(docs.where("not held_out"))
    found = language.identify_languages(docs, model, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.95."""
    return near_vectors.near_vectors(load(spark, tables_dir, "embeddings"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under the word-level vocabulary in ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(load(spark, tables_dir, "documents"), file)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word model learned from six sevenths of them."""
    docs = load(spark, tables_dir, "documents")
    return suffix_tree.train_and_score(docs, language.held_out("doc_id", 7))


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = overlap.benchmark_overlap(
        load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), ["doc_id"]
    )
    n_hit = overlap.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        overlap.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a web capture, read the archives back and report the captures."""
    folder = f"{new_run_dir(spark, 'web-archive')}/warc"
    web_archive.write_captures(load(spark, tables_dir, "pages"), folder)
    return web_archive.captures(spark, folder).select(
        F.expr("try_cast(capture_id as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.expr("try_cast(first_capture as bigint)").alias("refers_to"),
        "request",
        "metadata",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the heuristics that speak against it."""
    docs = load(spark, tables_dir, "documents")
    abuse = quality.learn_abusive_words(docs, load(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, quality.fit_quality(docs, abuse=abuse), ["doc_id"])


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL policy lets each page in, by rule or by path template."""
    return url_filter.judge_urls(load(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose five-word shingles have a similarity of at least 0.75."""
    return near_documents.near_duplicates(load(spark, tables_dir, "documents"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling rate of every document for a mix with flatter shares of sources."""
    docs = load(spark, tables_dir, "documents")
    keys = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"))}
    return mixing.mix(docs, keys, flatten=["source"], budget=mixing.KEPT).select("doc_id", "source", "lang", "tokens", "rate", "sampled")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document, read the files back and report place, length and checksum."""
    folder = f"{new_run_dir(spark, 'token-files')}/tokens"
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_ids(load(spark, tables_dir, "documents"), file, folder, END_OF_DOCUMENT)
    return token_files.with_checksum(token_files.read_token_ids(spark, folder))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(load(spark, tables_dir, "documents"))
