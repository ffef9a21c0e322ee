"""Mining phrases whose words occur together more often than apart.

The words of all texts form a weighted de Bruijn graph.  From each word
occurrence goes one edge, the longest phrase that begins there; equal edges
are added up.  How often a shorter phrase occurs is the flow through its
node: the edges that begin with it, and those that end with it because a piece
of text ends there.  So no shorter phrase is ever counted in the texts.  A
phrase all of whose flow goes on to one longer phrase lies on an unary path,
and only the end of the path is reported.

Most phrases are rare.  Earlier passes count words, then pairs and triples of
words by slots of a table of fixed size, and edges stop before a word, pair or
triple whose slot is rare.  Such a phrase is certainly rare itself, so frequent
phrases keep their exact counts.  Words outside all frequent pairs get no edge.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surfrank.llm.columns import mix, texts_of
from surfrank.session import new_run_dir, snapshot

SLOTS = 1 << 27  # one bit each is sent to every task: 16 MB
UNKNOWN = "und"
SIFTED = 3  # words of the longest phrases that are counted by slots
_STRETCH = 4 << 20  # bytes of text that are worked on together
_PARTNER = 0x5851F42D4C957F2D  # sets these slots of words apart from their others
_HELD = 400_000  # edges that a task adds up before it passes them on
_BREAKS = ".,;:!?\n\v\f\r"
#: A-Z become small, breaks between pieces a line feed, tabs a blank.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS.encode(), b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS)
)


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts of about ``_STRETCH`` bytes in all, cut between pieces, with the end and language of each part."""
    codes = batch.column("lang").to_numpy(zero_copy_only=False)
    parts: list[bytes] = []
    langs: list[int] = []
    size = 0

    def ready() -> tuple[bytes, np.ndarray, np.ndarray]:
        return b"\n".join(parts), np.cumsum([len(p) + 1 for p in parts]), np.array(langs)

    for text, lang in zip(texts_of(batch.column("text")), codes):
        text = text.translate(_PLAIN)
        begin = 0
        while begin < len(text):
            end = len(text)
            if end - begin > _STRETCH:
                cut = text.rfind(b"\n", begin, begin + _STRETCH)
                cut = cut if cut >= 0 else text.find(b"\n", begin + _STRETCH)
                end = cut + 1 if cut >= 0 else end
            parts.append(text[begin:end])
            langs.append(lang)
            size += end - begin
            begin = end
            if size >= _STRETCH:
                yield ready()
                parts, langs, size = [], [], 0
    if parts:
        yield ready()


class _Words:
    """The words of one stretch: codes, distinct words, languages, and whether the next one is in the same piece."""

    def __init__(self, text: bytes, ends: np.ndarray, langs: np.ndarray):
        raw = np.frombuffer(text, np.uint8)
        gap = (raw == 32) | (raw == 10)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).view(np.int8)))
        begins, stops = edges[::2], edges[1::2]
        offsets = np.concatenate(([0], np.cumsum(stops - begins))).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw[~gap])]
        coded = pa.Array.from_buffers(pa.string(), len(begins), buffers).dictionary_encode()
        self.names = coded.dictionary
        self.code = coded.indices.to_numpy().astype(np.int64)
        self.lang = langs[np.searchsorted(ends, begins, side="right")]
        piece = np.searchsorted(np.flatnonzero(raw == 10), begins)
        self.joined = np.append(piece[1:] == piece[:-1], False) if len(begins) else np.zeros(0, bool)
        own = np.array([zlib.crc32(w) for w in self.names.cast(pa.binary()).to_pylist()], np.uint64)
        self.hash = own[self.code] + (self.lang.astype(np.uint64) << np.uint64(32))

    def slots(self, size: int) -> np.ndarray:
        """The slot of the ``size`` words from each word on."""
        key = self.hash
        for step in range(1, size):
            key = mix(key) + _later(self.hash, step)
        return (mix(key + np.uint64(size)) % np.uint64(SLOTS)).astype(np.int64)

    def whole(self, shorter: np.ndarray) -> np.ndarray:
        """Where a phrase begins, if ``shorter`` marks the beginnings of those with one word less."""
        return self.joined & shorter & _later(shorter, 1)

    def partners(self, pairs: np.ndarray) -> np.ndarray:
        """The slots that mark words of frequent pairs, one for each word that ``pairs`` finds in one."""
        inside = pairs.copy()
        inside[1:] |= pairs[:-1]
        return self.partner_slots()[inside]

    def partner_slots(self) -> np.ndarray:
        return (mix(self.hash ^ np.uint64(_PARTNER)) % np.uint64(SLOTS)).astype(np.int64)

    def listed(self, often: np.ndarray, size: int) -> list[np.ndarray]:
        """For 1 to ``size`` words, where phrases begin none of whose parts has a rare slot."""
        found: list[np.ndarray] = []
        for n in range(1, size + 1):
            frequent = _marked(often, self.slots(n))
            found.append(frequent & self.whole(found[-1]) if found else frequent)
        return found


def _marked(often: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (often[slot >> 3] >> (slot & 7) & 1).astype(bool)


def _later(values: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` places on, 0 behind the end."""
    return np.concatenate((values[step:], np.zeros(min(step, len(values)), values.dtype)))


def _edges(words: _Words, often: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, pa.Array, int, np.ndarray]]:
    """Languages, phrases, number of words and counts of the edges of each length, then all words under ``""``."""
    begins = words.listed(often, min(SIFTED, longest))
    while len(begins) < longest:
        begins.append(words.whole(begins[-1]))
    length = np.sum(begins, axis=0)
    length[(length == 1) & ~_marked(often, words.partner_slots())] = 0
    base = max(1, len(words.names))
    for n in range(1, longest + 1):
        at = np.flatnonzero(length == n)
        if not len(at):
            continue
        key = words.lang[at] * base + words.code[at]
        for step in range(1, n):
            key = np.unique(key, return_inverse=True)[1] * base + words.code[at + step]
        _, first, times = np.unique(key, return_index=True, return_counts=True)
        at = at[first]
        parts = [words.names.take(pa.array(words.code[at + step])) for step in range(n)]
        yield words.lang[at], pc.binary_join_element_wise(*parts, " "), n, times
    langs, times = np.unique(words.lang, return_counts=True)
    yield langs, pa.array([""] * len(langs)), 0, times


def _frequent_slots(rows: DataFrame, least: int) -> np.ndarray:
    """One bit for each slot, set if phrases of some length fall into it ``least`` times."""
    often = np.zeros(SLOTS // 8, np.uint8)
    for size in range(1, SIFTED + 1):
        sent = rows.sparkSession.sparkContext.broadcast(often)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for stretch in _stretches(batch):
                    words = _Words(*stretch)
                    slots = words.slots(size)
                    if size > 1:
                        shorter = words.listed(sent.value, size - 1)[-1]
                        slots = slots[words.whole(shorter)]
                    if size == 3:
                        slots = np.concatenate((slots, words.partners(shorter)))
                    slots, times = np.unique(slots, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times)], names=["slot", "n"])

        slots = rows.select("lang", "text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
        number = F.col("slot") + 1  # bitmap functions count from one
        marks = slots.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(number).alias("bucket"))
        marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).toArrow()
        often = often.copy()
        for bucket, bits in zip(marks.column("bucket").to_pylist(), marks.column("bits").to_pylist()):
            often[(bucket - 1) * len(bits) : bucket * len(bits)] |= np.frombuffer(bits, np.uint8)
    return often


def _added_up(tables: list[pa.Table], key: list[str]) -> pa.Table:
    found = pa.concat_tables(tables).group_by(key).aggregate([("n", "sum")])
    return found.select([*key, "n_sum"]).rename_columns([*key, "n"]).combine_chunks()


def _words_of(phrase: str, k: Column) -> Column:
    """The first ``k`` words of a phrase, or its last ones if ``k`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), k)


def phrase_counts(docs: DataFrame, least: int, longest: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, phrase, words, a``: every phrase of 2 to ``longest`` words that occurs ``least`` times in its language.

    Single words are counted if they stand in such a phrase.
    The row with the empty phrase (0 words) counts all words of a language.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "collocations")
    named = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("name"), F.col(text).alias("text")).where("text is not null")
    # Tasks tell languages apart by a number that is the same everywhere.
    rows = named.select("name", F.crc32(F.encode("name", "utf-8")).alias("lang"), "text")

    sent = spark.sparkContext.broadcast(_frequent_slots(rows, least))
    key = ["lang", "phrase", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            names = dict(zip(batch.column("lang").to_pylist(), batch.column("name").to_pylist()))
            for stretch in _stretches(batch):
                for langs, phrases, n, times in _edges(_Words(*stretch), sent.value, longest):
                    own = pa.array([names[code] for code in langs.tolist()], pa.string())
                    columns = [own, phrases, pa.array(np.full(len(times), n, np.int32)), pa.array(times)]
                    held.append(pa.table(columns, names=[*key, "n"]))
                if sum(map(len, held)) > _HELD:
                    held = [_added_up(held, key)]
                    if len(held[0]) > _HELD // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from _added_up(held, key).to_batches()

    edges = rows.mapInArrow(run, "lang string, phrase string, words int, n long")
    edges = edges.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    lengths = F.explode(F.when(F.col("words") > 0, F.sequence(F.lit(1), "words")).otherwise(F.array(F.lit(0)))).alias("k")
    flow = edges.select("lang", "phrase", "n", lengths)
    flow = flow.groupBy("lang", _words_of("phrase", F.col("k")).alias("phrase"), F.col("k").alias("words")).agg(F.sum("n").alias("a"))
    return snapshot(flow.where((F.col("a") >= least) | (F.col("words") == 0)), f"{run_dir}/phrases")


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` phrases of each language that hold together best.

    A phrase has 2 to ``longest`` words of one piece of text, in small letters
    (A-Z only), and occurs ``least`` times or more (``a``).  ``score`` is
    1000 * a * n / (l * r), rounded down, at the cut where it is least:
    ``l`` and ``r`` count the phrases on both sides of the cut, ``n`` all words
    of the language.  Phrases that occur only within one longer phrase are left
    out.  Documents without a language share one; null texts have no words, and
    repeated rows count each time.  Other columns are ignored.
    """
    counts = phrase_counts(docs, least, longest, text, lang)
    phrases = counts.where("words > 1")
    head = _words_of("phrase", F.col("words") - 1)
    tail = _words_of("phrase", F.lit(1) - F.col("words"))
    longer = phrases.where("words > 2").select("lang", F.explode(F.array(head, tail)).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("onward"))
    ends = phrases.join(longer, ["lang", "phrase"], "left").where("onward is null or onward < a").drop("onward")

    cuts = ends.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", _words_of("phrase", F.col("k")).alias("left"), _words_of("phrase", F.col("k") - F.col("words")).alias("right"))
    part = counts.where("words > 0")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    cuts = cuts.join(counts.where("words = 0").select("lang", F.col("a").alias("n")), "lang")
    exact = lambda *factors: reduce(lambda x, y: x * y, [F.col(f).cast("decimal(19,0)") for f in factors])
    scored = cuts.select("*", exact("a", "n").alias("over"), exact("l", "r").alias("under"))
    scored = scored.withColumn("score", F.expr("(1000 * over) div under"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
