"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  They are found with an index of variable-length grams:

* The dictionary holds the grams that many words share.  At every letter of a
  word begins one gram, which grows while it is in the dictionary.  Common
  beginnings so get longer grams and their lists stay short.
* A gram ends where its own letters say so, hence one edit changes only the
  grams that lie over it.  Of two grams that do not overlap, one edit affects
  one at most: the first one and all before it stay as they are, or the second
  one and all behind it.  So lists are divided by what stands on one side of a
  gram, the two with the fewest words expected are merged, and the words found
  in them are verified.

Which grams the dictionary holds decides how long the lists are, never which
pairs are found.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.session import new_run_dir, snapshot

LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST, LONGEST = 2, 8  # letters of a gram
COMMON = 300  # words that share a gram of the dictionary, at least
ENTRIES = 500_000  # most grams in the dictionary
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_END = "\n"  # stands after the last letter


def word_occurrences(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``word``: one row for every run of Latin letters in the texts, A-Z lower-cased.

    Null texts have no words.  A kept column named ``word`` is replaced.
    """
    small = F.translate(F.col(text), _CAPITALS, _CAPITALS.lower())
    kept = [F.col(c) for c in keep if c.lower() != "word"]
    return docs.select(*kept, F.explode(F.regexp_extract_all(small, F.lit(LETTERS), F.lit(0))).alias("word"))


def spelling_variants(
    occurrences: DataFrame, word: str = "word", least_letters: int = 6, least_count: int = 5, times_as_frequent: int = 5
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that is long and frequent enough.

    ``occurrences`` has one row for each time a word occurs; null words are
    ignored.  ``n`` counts them.  ``form`` is the most frequent near word (the
    first in code-point order among equals) if it is ``times_as_frequent`` as
    the word, and ``form_n`` its count; otherwise both are null.  ``root``
    follows the forms to the last one and is the word itself without a form.
    ``n_near`` counts the near words.
    """
    if least_letters < 3:
        raise ValueError("words of fewer than three letters have no two grams apart")
    spark = occurrences.sparkSession
    run_dir = new_run_dir(spark, "spelling")
    counted = occurrences.select(F.col(word).alias("word")).where(F.char_length("word") >= least_letters)
    counted = counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    words = snapshot(counted, f"{run_dir}/words")

    near = near_words(words)
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("word"), F.col("a_n").alias("n")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form"))).alias("best")
    )
    strong = -F.col("best.less") >= times_as_frequent * F.col("n")
    best = best.select("word", "n_near", F.when(strong, F.col("best.form")).alias("form"), F.when(strong, -F.col("best.less")).alias("form_n"))
    best = snapshot(best, f"{run_dir}/near")
    roots = _last_forms(best.where("form is not null").select("word", F.col("form").alias("root")), run_dir)
    return (
        words.join(best, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )


def _last_forms(forms: DataFrame, run_dir: str) -> DataFrame:
    """Follow ``word, root`` links to their ends; every round doubles the steps taken."""
    turn = 0
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = snapshot(longer, f"{run_dir}/roots-{turn}")
        forms, turn = longer.drop("moved"), turn + 1
        if longer.where("moved").isEmpty():
            return forms


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n`` for every two near words of ``words`` (distinct ``word``, ``n``), each pair once."""
    spark = words.sparkSession
    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    grams = words.select("word").mapInArrow(_all_grams, "gram string")
    least = max(COMMON, letters * (LONGEST - SHORTEST) // ENTRIES)
    common = grams.groupBy("gram").count().where(F.col("count") > least).toArrow()
    sent = spark.sparkContext.broadcast(dict(zip(common.column("gram").to_pylist(), common.column("count").to_pylist())))

    def rows(asking: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = _lists_to_read if asking else _lists_to_enter
            for batch in batches:
                found = [
                    (word, n, *entry)
                    for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist())
                    for entry in entries(word, sent.value)
                ]
                columns = list(zip(*found)) or [[]] * len(_KINDS)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS.values())], names=list(_KINDS))

        return run

    schema = "word string, n long, gram string, letters int, place int, most int, side long"
    index = words.select("word", "n").mapInArrow(rows(False), schema).withColumnsRenamed({"word": "b", "n": "b_n"})
    asked = words.select("word", "n").mapInArrow(rows(True), schema).withColumnsRenamed({"word": "a", "n": "a_n"})
    # Sizes are estimated from the short table of words, which would have the whole index sent to every task.
    found = asked.join(index.hint("merge"), ["gram", "letters", "place", "most", "side"])
    once = (F.char_length("a") < F.col("letters")) | (F.col("a") < F.col("b"))
    return found.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


_KINDS = {"word": pa.string(), "n": pa.int64(), "gram": pa.string(), "letters": pa.int32(), "place": pa.int32(), "most": pa.int32(), "side": pa.int64()}


def _most(letters: int) -> int:
    """Longest gram in a word, short enough for two that do not overlap."""
    return min(LONGEST, max(SHORTEST, letters // 2))


def _all_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every gram that may have to grow."""
    for batch in batches:
        grams = [
            word[i : i + size]
            for word in (w + _END for w in batch.column("word").to_pylist())
            for size in range(SHORTEST, _most(len(word) - 1))
            for i in range(len(word) - size + 1)
        ]
        yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string())], names=["gram"])


def grams_of(word: str, most: int, common: dict[str, int]) -> list[str]:
    """The gram that begins at each letter of ``word``."""
    marked, grams = word + _END, []
    for i in range(len(word)):
        size = SHORTEST
        while size < most and i + size < len(marked) and marked[i : i + size] in common:
            size += 1
        grams.append(marked[i : i + size])
    return grams


def _sides(word: str) -> tuple[list[int], list[int]]:
    """For each place, a checksum of the letters before it, and one of those from it on."""
    before, behind = [0], [1 << 32]
    for letter in word:
        before.append(zlib.crc32(letter.encode(), before[-1]))
    for letter in reversed(word):
        behind.append(zlib.crc32(letter.encode(), behind[-1] & 0xFFFFFFFF) | 1 << 32)
    return before, behind[::-1]


def _lists_to_enter(word: str, common: dict[str, int]) -> Iterator[tuple]:
    """The lists a word stands in, for words as long as itself or one letter shorter to find it."""
    before, behind = _sides(word)
    for most in {_most(len(word)), _most(len(word) - 1)}:
        for place, gram in enumerate(grams_of(word, most, common)):
            yield gram, len(word), place, most, before[place]
            yield gram, len(word), place, most, behind[min(place + len(gram), len(word))]


def _lists_to_read(word: str, common: dict[str, int]) -> Iterator[tuple]:
    """The lists that hold every near word of the same length or one letter longer."""
    most, size = _most(len(word)), len(word)
    grams = grams_of(word, most, common)
    before, behind = _sides(word)
    expected = [min(common.get(part, COMMON) for part in (g[:-1], g[1:], g)) for g in grams]
    first = [math.log(n) - i for i, n in enumerate(expected)]  # each letter beside a gram makes its list shorter
    second = [math.log(n) - max(0, size - i - len(g)) for i, (n, g) in enumerate(zip(expected, grams))]
    best = list(range(size))  # from each place on
    for i in range(size - 2, -1, -1):
        best[i] = min(i, best[i + 1], key=second.__getitem__)
    pairs = ((i, best[i + len(g)]) for i, g in enumerate(grams) if i + len(g) < size)
    i, j = min(pairs, key=lambda p: max(first[p[0]], second[p[1]]))
    for longer in (0, 1):
        yield grams[i], size + longer, i, most, before[i]
        yield grams[j], size + longer, j + longer, most, behind[min(j + len(grams[j]), size)]
