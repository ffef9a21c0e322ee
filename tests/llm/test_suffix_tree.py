"""Scores of the suffix tree against a plain tree that descends to the longest node.

All texts here are made up for the tests.
"""

import glob
import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from surfrank.llm import suffix_tree
from surfrank.session import snapshot


class PlainTree:
    """Contexts as tuples of words, each with its own next words and a back-off weight."""

    def __init__(self, texts):
        split = [suffix_tree.tokens_of(t.encode()) for t in texts]
        self.words = Counter(w for words in split for w in words)
        self.mass = self.words.total() + len(self.words) + 1
        runs = Counter(
            tuple(words[i : i + n]) for words in split for n in range(1, suffix_tree.DEPTH + 2) for i in range(len(words) - n + 1)
        )
        self.nodes = {}
        nexts = defaultdict(list)
        for run, n in runs.items():
            if len(run) > 1 and n >= suffix_tree.LEAST:
                nexts[run[:-1]].append((run[-1], n))
        for context in sorted(nexts, key=len):
            own, gain, seen, parent_mass = {}, 0.0, 0, 0.0
            for word, n in nexts[context]:
                expected = self.probability(context[1:], word)
                own[word] = (n + suffix_tree.SMOOTHING * expected) / (runs[context] + suffix_tree.SMOOTHING)
                gain += n * math.log(own[word] / expected)
                seen, parent_mass = seen + n, parent_mass + expected
            back = max(1 - sum(own.values()), 1e-9) / max(1 - parent_mass, 1e-9)
            if gain + (runs[context] - seen) * math.log(back) > suffix_tree.DIVERGENCE * len(own):
                self.nodes[context] = back, own

    def probability(self, context, word):
        factor = 1.0
        while context:
            if context in self.nodes:
                back, own = self.nodes[context]
                if word in own:
                    return factor * own[word]
                factor *= back
            context = context[1:]
        return factor * (self.words[word] + 1) / self.mass

    def score(self, text):
        words = suffix_tree.tokens_of(text.encode())
        before = lambda i: tuple(words[max(0, i - suffix_tree.DEPTH) : i])
        return sum(math.log10(self.probability(before(i), w)) for i, w in enumerate(words))


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    phrases = ["new york city hall", "old town hall", "a b c", "a b d", "the end", "x", "y", "city of york"]
    phrases += [f"w{i}" for i in range(60)]
    return [" ".join(rng.choice(phrases) for _ in range(rng.randrange(80))) for _ in range(n)]


def test_scores_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT", 20)  # most words take the way of rare ones
    texts = made_up_texts(300) + ["", "Never seen", "new york city never", "a b " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in suffix_tree.train_and_score(docs, F.col("doc_id") % 5 == 2).collect()}
    tree = PlainTree([t for i, t in enumerate(texts) if i % 5 != 2])
    assert {len(context) for context in tree.nodes} == {1, 2, 3}
    for context in tree.nodes:
        unseen = tree.probability(context, None)  # one place is left for all unseen words
        assert sum(tree.probability(context, w) for w in tree.words) + unseen == pytest.approx(1)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].score == pytest.approx(tree.score(text))


def test_the_tree_grows_with_the_corpus(spark, scratch_dir):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    follows = {w: rng.sample(words, 3) for w in words}

    def text():
        out = [rng.choice(words)]
        while len(out) < 200:
            out.append(rng.choice(follows[out[-1]]))
        return (" ".join(out),)

    texts = [text() for _ in range(1200)]
    sizes = []
    for n in (300, 1200):
        training = spark.createDataFrame(texts[:n], "text string")
        counts = suffix_tree._count_words(training)
        sizes.append(suffix_tree._grow(training, counts, 200 * n, f"{scratch_dir}/{n}").count())
    assert sizes[1] > 2 * sizes[0] > 0


def test_only_pairs_that_may_be_frequent_travel_by_name(spark):
    # Made-up words: one pair occurs often enough, every other pair once.
    texts = [f"often together x{i} y{i}" for i in range(suffix_tree.LEAST)]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    every = np.full(suffix_tree.SLOTS // 8, 255, np.uint8)
    full = suffix_tree._full_slots(training, every)
    assert np.unpackbits(full).sum() == 1
    words = suffix_tree._words([b"often together"])[0]
    assert suffix_tree._marked(full, suffix_tree._join(words[:1], words[1:2])).all()


def test_written_tables_leave_no_shuffle_files(spark, scratch_dir):
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    held = lambda: {f for d in local for f in glob.glob(f"{d}/*/shuffle_*.data")}
    before = held()
    snapshot(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n")), f"{scratch_dir}/t")
    for _ in range(50):  # they are deleted in the background
        if not held() - before:
            break
        time.sleep(0.2)
    assert not held() - before
