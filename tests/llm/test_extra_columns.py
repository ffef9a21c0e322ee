"""The training-corpus pipeline on documents whose extra columns have names that its operators use.

All texts here are made up for the test.
"""

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F

EXTRA = ["_rate", "_key_0", "_bits", "_bucket", "rep", "block", "tokens_2", "a.b"]


def test_the_whole_pipeline_keeps_extra_columns(spark, small_tables_dir, scratch_dir):
    read = lambda name: spark.read.parquet(os.path.join(small_tables_dir, f"{name}.parquet"))
    docs = read("documents")
    texts = docs.where("lang = 'en'").select("text").limit(3).collect()
    odd = [(None, None), (10**9, ""), (10**9 + 1, None), (10**9 + 2, texts[0].text), (10**9 + 2, texts[0].text)]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    docs = docs.select(F.lit(random.Random(1).random()).alias("id"), "*", *[F.lit(c).alias(c) for c in EXTRA])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        read(name).write.parquet(f"{scratch_dir}/{name}.parquet")

    given = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == given.columns
    found = corpus_pipeline.run(spark, scratch_dir)
    assert set(given.columns) <= set(found.columns)
    rows = found.collect()
    assert 0 < len(rows) < given.count()
    assert all(r[c] == c for r in rows for c in EXTRA)
    assert all(r.text for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
