"""Language-model scores from a probabilistic suffix tree over words.

The root of the tree is the distribution of all words.  A deeper node is a
context of up to ``DEPTH`` words before the next one.  A context is retained if
its next words diverge from what its parent (the context without its first
word) predicts.  A text is scored by the longest suffix of what came before
each word that is a node.

Runs of words that occur ``LEAST`` times are candidates, whatever the corpus
size, so the tree grows with the corpus.  It is a table and never sent whole.
A node changes the log-probability of what follows it by a fixed amount, and so
does each of its own next words.  So a tree is one weight for every run of
words, and a text's score is its score under the root plus the weights of all
runs in it: descending to the longest node adds up the same terms.

Runs are named by 64-bit hashes.  Tasks keep bitmaps of a fixed size that tell
which runs are certainly not in a table; a fuller bitmap lets more runs through
to the join and changes no result.  Most pairs of words are rare, so before pairs
are counted, their occurrences are summed by slots of a bitmap: only pairs in slots
with enough of them travel under their full names.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.llm.columns import Texts, mix, slices, texts_of, word_hashes
from surfrank.llm.groups import map_groups
from surfrank.session import discard, new_run_dir, snapshot

DEPTH = 3
LEAST = 10  # occurrences of a run of words, for the tree to consider it
DIVERGENCE = 12.0  # least gain of a context, in nats over the corpus, for each next word it holds
SMOOTHING = 20.0  # weight of the parent's prediction, in tokens
END = b""  # the token after the last word
FREQUENT = 200_000  # words whose counts go to every task; those of all others are joined
SLOTS = 1 << 27  # bits of a bitmap (16 MB)
_END_HASH = np.array([0x5851F42D4C957F2D], np.uint64)
_BLOCK = 8 << 20  # bytes of the texts that look up their runs together
_HELD = 500_000  # entries that a task holds before it passes them on
_HELD_SLOTS = 2_000_000  # the same for slots, which take four bytes


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words between blanks, tabs and line breaks, A-Z lower-cased, then the end token."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def train_and_score(docs: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs``, learned from the rows where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  ``base_score`` is the log10 probability under word frequencies
    alone, ``score`` that of the whole tree.  Null texts count as empty: one
    end token.  Rows that repeat an id get one row each.  Without training
    rows every token is unknown and has probability one.
    """
    run_dir = new_run_dir(docs.sparkSession, "suffix-tree")
    rows = docs.select(F.col(doc_id).alias("id"), held_out.alias("held_out"), F.col(text).alias("text"))
    training = rows.where(~F.col("held_out")).select("text")

    counts = snapshot(_count_words(training), f"{run_dir}/words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    weights = snapshot(_grow(training, counts, total + distinct + 1, run_dir), f"{run_dir}/weights")
    frequent = _with_weights(_frequent(counts), weights, total + distinct + 1)
    encoded = snapshot(_encode(rows, frequent, _marks(weights)), f"{run_dir}/encoded")

    unit = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1)))
    rare = encoded.where("word is not null").join(counts, "word", "left").select(
        "row",
        F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("known"),
        (unit * F.col("times")).alias("base"),
        F.lit(0.0).alias("gain"),
    )
    gains = _gains(encoded, weights).select("row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), "gain")
    more = rare.unionByName(gains).groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "gain")])
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0))
    return encoded.where("n_tokens is not null").join(more, "row", "left").select(
        F.col("id").alias(doc_id),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("more_gain", F.lit(0.0))).alias("score"),
    )


def _grow(training: DataFrame, counts: DataFrame, mass: int, run_dir: str) -> DataFrame:
    """The tree as ``gram, weight``: what each run of words adds to the log10 probability of a text.

    ``level`` has the frequent runs of one length with their counts and the
    probability ``p`` of their last word after the others.
    """
    level = _hashed(counts.where(F.col("n") >= LEAST)).withColumn("p", (F.col("n") + 1) / F.lit(float(mass)))
    level = snapshot(level, f"{run_dir}/level-1")
    marks = _marks(level)
    weights = []
    for length in range(2, DEPTH + 2):
        runs = _count_runs(training, marks, length)
        last = level.select(F.col("gram").alias("suffix"), F.col("p").alias("expected"))
        before = level.select(F.col("gram").alias("context"), F.col("n").alias("size"))
        runs = runs.join(last, "suffix").join(before, "context")
        p = (F.col("n") + SMOOTHING * F.col("expected")) / (F.col("size") + SMOOTHING)
        runs = snapshot(runs.select("gram", "context", "n", "size", "expected", p.alias("p")), f"{run_dir}/runs-{length}")
        nodes = snapshot(_retained(runs), f"{run_dir}/nodes-{length}")
        own = F.log10(F.col("p") / F.col("expected")) - F.col("back")
        kept = F.when(F.col("back").isNotNull(), F.col("p")).otherwise(F.col("expected"))
        level = runs.join(nodes, "context", "left").select("gram", "n", kept.alias("p"), own.alias("weight"))
        level = snapshot(level, f"{run_dir}/level-{length}")
        discard(training.sparkSession, f"{run_dir}/runs-{length}")
        marks = marks | _marks(level)
        weights += [level.where("weight is not null").select("gram", "weight"), nodes.select("context", "back")]
    every = weights[0]
    for part in weights[1:]:
        every = every.union(part)
    return every.groupBy("gram").agg(F.sum("weight").alias("weight"))


def _retained(runs: DataFrame) -> DataFrame:
    """Contexts that gain enough over their parents, with the log10 of their back-off weight."""
    sums = runs.groupBy("context").agg(
        F.first("size").alias("size"),
        F.count("*").alias("nexts"),
        F.sum("n").alias("followed"),
        F.sum(F.col("n") * F.ln(F.col("p") / F.col("expected"))).alias("gain"),
        F.sum("p").alias("mass"),
        F.sum("expected").alias("parent_mass"),
    )
    left = lambda c: F.greatest(1 - F.col(c), F.lit(1e-9))
    sums = sums.withColumn("back", left("mass") / left("parent_mass"))
    gain = F.col("gain") + (F.col("size") - F.col("followed")) * F.ln("back")
    return sums.where(gain > DIVERGENCE * F.col("nexts")).select("context", F.log10("back").alias("back"))


def _marks(grams: DataFrame) -> np.ndarray:
    """A bitmap of the table's ``gram`` column."""
    slot = F.pmod("gram", F.lit(SLOTS)) + 1
    found = grams.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    marks = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for batch in found.toArrow().to_batches():
        for bucket, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            marks[bucket - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _marked(marks: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = grams & np.uint64(8 * len(marks) - 1)
    return (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, the place of each in its text, and the number of its text."""
    parts = [np.concatenate([word_hashes(text or b""), _END_HASH]) for text in texts]
    sizes = np.array([len(part) for part in parts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    return np.concatenate(parts), np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner], owner


def _join(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The hash of a run from those of the run without its last and without its first word."""
    return mix(context * np.uint64(0xD6E8FEB86659FD93) + suffix)


def _ends(good: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Tokens that end a run of ``length`` words whose two shorter runs are ``good``."""
    at = np.flatnonzero(good[1:] & good[:-1]) + 1
    return at[place[at] >= length - 1]


def _hashes(words: list[bytes]) -> np.ndarray:
    grams = np.repeat(_END_HASH, len(words))
    grams[np.array([w != END for w in words], bool)] = word_hashes(b" ".join(words))
    return grams


def _hashed(counts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array(_hashes(batch.column(0).to_pylist()).view(np.int64))
            yield pa.RecordBatch.from_arrays([grams, batch.column(1)], names=["gram", "n"])

    return counts.select("word", "n").mapInArrow(run, "gram long, n long")


def _runs_in(texts: Texts, marks: np.ndarray | None, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``length`` words whose shorter runs are all marked, as hashes without the last and the first word.

    Without ``marks``, all pairs.
    """
    grams, place, _ = _words(texts)
    good = np.ones(len(grams), bool) if marks is None else _marked(marks, grams)
    for n in range(2, length):
        at = _ends(good, place, n)
        grams[at] = _join(grams[at - 1], grams[at])
        good = np.zeros(len(grams), bool)
        good[at] = _marked(marks, grams[at])
    at = _ends(good, place, length)
    return grams[at - 1], grams[at]


def _full_slots(training: DataFrame, marks: np.ndarray) -> np.ndarray:
    """A bitmap of the slots in which pairs of marked words occur ``LEAST`` times in all.

    An occurrence takes two bytes in the shuffle: its place among the 65,536 slots of its bucket.
    """
    sent = training.sparkSession.sparkContext.broadcast(marks)
    buckets = SLOTS >> 16

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.sort(np.concatenate(held))
        more = np.zeros(len(slots), bool)
        more[LEAST:] = slots[LEAST:] == slots[:-LEAST]
        slots = slots[~more]  # a slot is full with LEAST of them
        ends = np.searchsorted(slots, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(16))
        places = pa.py_buffer(slots.astype("<u2"))
        places = pa.Array.from_buffers(pa.binary(), buckets, [None, pa.py_buffer((2 * ends).astype(np.int32)), places])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), places], names=["bucket", "places"]).filter(pa.array(np.diff(ends) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            texts = texts_of(batch.column(0))
            for begin, end in slices(texts):
                pairs = _join(*_runs_in(texts[begin:end], sent.value, 2))
                held.append((pairs & np.uint64(SLOTS - 1)).astype(np.uint32))
                size += len(pairs)
                if size > _HELD_SLOTS:
                    yield dealt(held)
                    held, size = [], 0
        if held:
            yield dealt(held)

    def full(bucket: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(bucket["places"].to_pylist()), "<u2")
        bits = np.packbits(np.bincount(places, minlength=1 << 16) >= LEAST, bitorder="little")
        return pa.table({"bucket": bucket["bucket"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    found = map_groups(training.mapInArrow(run, "bucket long, places binary"), "bucket", full, "bucket long, bits binary")
    pairs = np.zeros((buckets, 8192), np.uint8)
    for batch in found.toArrow().to_batches():
        for bucket, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            pairs[bucket] = np.frombuffer(bits, np.uint8)
    return pairs.ravel()


def _count_runs(training: DataFrame, marks: np.ndarray, length: int) -> DataFrame:
    """``gram, context, suffix, n`` of the runs of ``length`` words that occur ``LEAST`` times.

    Only runs are counted whose shorter runs are marked as frequent, and only pairs
    in full slots; no other run can be frequent.
    """
    sent = training.sparkSession.sparkContext.broadcast(_full_slots(training, marks) if length == 2 else marks)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        context, suffix = np.concatenate(held, axis=1)
        _, at, times = np.unique(_join(context, suffix), return_index=True, return_counts=True)
        order = np.argsort(context[at])  # equal contexts side by side take little room in a shuffle
        at, times = at[order], times[order]
        columns = [context[at].view(np.int64), suffix[at].view(np.int64), times]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["context", "suffix", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            texts = texts_of(batch.column(0))
            for begin, end in slices(texts):
                if length == 2:
                    runs = np.stack(_runs_in(texts[begin:end], None, 2))
                    runs = runs[:, _marked(sent.value, _join(*runs))]
                else:
                    runs = np.stack(_runs_in(texts[begin:end], sent.value, length))
                held.append(runs)
                size += runs.shape[1]
                if size > 2 * _HELD:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, suffix = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            gram = pa.array(_join(context, suffix).view(np.int64))
            yield pa.RecordBatch.from_arrays([gram, *batch.columns], names=["gram", *batch.schema.names])

    parts = training.mapInArrow(run, "context long, suffix long, n long")
    runs = parts.groupBy("context", "suffix").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    return runs.mapInArrow(name, "gram long, context long, suffix long, n long")


def _count_words(training: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch.column(0)):
                held.update(tokens_of(text))
                if len(held) > _HELD:
                    yield _pairs(held)
                    held.clear()
        yield _pairs(held)

    def _pairs(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    return training.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, at most ``FREQUENT``, most frequent first."""
    step = F.floor(F.log2("n") * 64)  # words of about equal frequency come together
    least, held = 0, 0
    for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        held += r.words
        if held > FREQUENT:
            least = r.step + 1
            break
    found = counts.where(step >= least).toArrow()
    return sorted(zip(found.column("word").to_pylist(), found.column("n").to_pylist()), key=lambda x: (-x[1], x[0]))


def _with_weights(frequent: list[tuple[bytes, int]], weights: DataFrame, mass: int) -> tuple[dict, np.ndarray, np.ndarray]:
    """Numbers of the frequent words, and for each its log10 probability and its weight as a context."""
    numbers = {word: i for i, (word, _) in enumerate(frequent)}
    logs, gains = np.log10((np.array([n for _, n in frequent], float) + 1) / mass), np.zeros(len(frequent))
    if frequent:
        names = pa.table({"gram": _hashes([word for word, _ in frequent]).view(np.int64), "number": np.arange(len(frequent))})
        found = weights.join(F.broadcast(weights.sparkSession.createDataFrame(names)), "gram").select("number", "weight").toArrow()
        gains[found["number"].to_numpy()] = found["weight"].to_numpy()
    return numbers, logs, gains


def _encode(rows: DataFrame, frequent: tuple[dict, np.ndarray, np.ndarray], marks: np.ndarray) -> DataFrame:
    """Texts, their rare words and their runs, as three kinds of rows.

    Each text has its score from frequent words, and in ``at`` the other runs
    that may have a weight, as places in the list ``grams`` of its block of texts.
    """
    sent = rows.sparkSession.sparkContext.broadcast((*frequent, marks))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "id", "held_out", "text")
    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, base double, gain double, "
        "block long, at array<int>, grams array<long>, word binary, times long"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), None, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
    kinds += [pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, logs, gains, marks = sent.value

        def made(size: int, **columns) -> pa.RecordBatch:
            columns = [columns.get(n, pa.nulls(size, k or batch.column(1).type)) for n, k in zip(names, kinds)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            texts = texts_of(batch.column(3))
            for begin, end in slices(texts, _BLOCK):
                row, id_, held_out, _ = batch.slice(begin, end - begin).columns
                facts, listed, rare_rows, words_, times = [], [], [], [], []
                for i, text in enumerate(texts[begin:end]):
                    words = tokens_of(text)
                    number = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                    known = number >= 0
                    listed.append(known)
                    number = number[known]
                    facts.append((len(words), len(number), float(logs[number].sum()), float(gains[number].sum())))
                    if not known.all():
                        rare = Counter(words[k] for k in np.flatnonzero(~known))
                        rare_rows += [i] * len(rare)
                        words_ += rare
                        times += rare.values()
                n_tokens, n_known, base, gain = (pa.array(c) for c in zip(*facts))
                at, grams = _runs_of(texts[begin:end], np.concatenate(listed), marks)
                block = pa.array(np.full(end - begin, row[0].as_py()))
                scores = {"n_tokens": n_tokens, "n_known": n_known, "base": base, "gain": gain}
                yield made(end - begin, row=row, id=id_, held_out=held_out, **scores, block=block, at=at)
                yield made(1, block=block[:1], grams=pa.array([grams.view(np.int64)], pa.list_(pa.int64())))
                rare_rows = row.take(pa.array(rare_rows, pa.int64()))
                yield made(len(words_), row=rare_rows, word=pa.array(words_, pa.binary()), times=pa.array(times, pa.int64()))

    return rows.mapInArrow(run, schema)


def _runs_of(texts: Texts, listed: np.ndarray, marks: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """For each text its marked runs of up to ``DEPTH + 1`` words, as places in the list of all of them.

    Single words that are ``listed`` are left out.
    """
    grams, place, owner = _words(texts)
    at = np.arange(len(grams))
    found, owners = [], []
    for length in range(1, DEPTH + 2):
        if length > 1:
            good = np.zeros(len(grams), bool)
            good[at] = True
            at = _ends(good, place, length)
            grams[at] = _join(grams[at - 1], grams[at])
        hit = _marked(marks, grams[at])
        hit = at[hit if length > 1 else hit & ~listed]
        found.append(grams[hit])
        owners.append(owner[hit])
    owners = np.concatenate(owners)
    distinct, places = np.unique(np.concatenate(found), return_inverse=True)
    places = places[np.argsort(owners, kind="stable")].astype(np.int32)
    ends = np.cumsum(np.bincount(owners, minlength=len(texts)))
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(places)), distinct


def _gains(encoded: DataFrame, weights: DataFrame) -> DataFrame:
    """``row, gain``: the summed weights of all runs of a text.  Each block of texts looks a run up once."""
    asked = encoded.where("grams is not null").select("block", F.posexplode("grams").alias("place", "gram"))
    found = asked.join(weights, "gram").groupBy("block").agg(F.collect_list(F.struct("place", "weight")).alias("found"))
    found = found.select("block", F.col("found.place").alias("places"), F.col("found.weight").alias("weights"))
    texts = encoded.where("n_tokens is not null").select("block", "row", "at")
    return map_groups(texts.unionByName(found, allowMissingColumns=True), "block", _sum_weights, "row long, gain double")


def _sum_weights(block: pa.Table) -> pa.Table | None:
    texts, found = block.filter(pc.is_valid(block["row"])), block.filter(pc.is_valid(block["places"]))
    if not found.num_rows:
        return None
    flat = lambda column: column.combine_chunks().flatten().to_numpy()
    at, places = flat(texts["at"]), flat(found["places"])
    weight = np.zeros(1 + max(at.max(initial=0), places.max(initial=0)))
    weight[places] = flat(found["weights"])
    owner = np.repeat(np.arange(texts.num_rows), pc.list_value_length(texts["at"]).to_numpy())
    return pa.table({"row": texts["row"], "gain": np.bincount(owner, weight[at], texts.num_rows)})
