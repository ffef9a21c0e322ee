"""Quality of texts from weak labels.

Heuristic labellers each vote good, bad or nothing on a text.  Expectation
maximisation over all texts estimates how reliable every labeller is, without
any true labels: only the counts of vote patterns are needed.  The posterior
of each pattern then labels the texts that train a hashed linear scorer, which
also judges texts between the labellers' thresholds.

The labeller for abuse is decisive: an abusive text is bad, whatever its form.
It judges a text as a whole and by its worst passage, so that neither abuse in a long text is
diluted nor a single harsh word in it decides.  It knows some English insults.  Where labelled texts are at hand it also learns
the words that abusive texts use and others hardly do, so that it works in
every language of the corpus.  A beginning of words stands for all words with
it only if abusive texts use several: "worthless" says nothing about "worth".

The scorer is fitted on about ``SAMPLE`` distinct texts, drawn from every vote
pattern and weighted by how often the patterns occur, so that rare faults are
learned too.  The abusive vocabulary is learned from about ``LABELLED`` texts;
everything else is computed over all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.llm.columns import annotate, put_back, set_apart, texts_of
from surfrank.session import new_run_dir, snapshot

SAMPLE = 6_000
BUCKETS = 1 << 10  # of hashed byte pairs
FALSE_ALARM = 0.01  # most votes of a labeller against good texts
MISSED = 0.1  # most texts with its own fault that a labeller does not vote against
GOOD, BAD, NONE = 1, 2, 0

LABELLED = 20_000  # labelled texts that the abusive vocabulary is learned from
STEM = 5  # letters of the beginnings that may stand for words
FORMS = 3  # fewest words of abusive texts with a listed beginning
ENTRIES = 1_000  # most words and beginnings in the vocabulary
TIMES_AS_FREQUENT = 8  # in abusive texts as in others, for a word to be listed
ABUSIVE_TEXTS = 3  # fewest abusive texts with a listed word
ABUSIVE_SHARE = 0.01  # and least share of them, so that no word is listed by chance
EVIDENCE = 4.0  # log likelihood ratio from which a text counts as abusive
STRETCH = 50  # words of a passage that is judged by itself
OF_MANY = 4.0  # more evidence that a passage needs, as a text has many
STRONGEST = 4.5  # most that one word can add: enough in a short text only
PER_WORD = 0.03  # least that each word speaks against abuse

#: Words that mark a text as abusive.
INSULTS = "clown disgusting idiot idiots loser moron morons pathetic scum stupid trash worthless".split()
_INSULTS = frozenset(INSULTS)

_KIND = np.zeros(256, np.int64)  # of a byte: 0 other symbol, 1 small letter, 2 capital, 3 digit, 4 blank, 5 punctuation
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91], _KIND[48:58], _KIND[[9, 10, 11, 12, 13, 32]] = 2, 3, 4
_KIND[[ord(c) for c in ".,;:'\"?!|-()"]] = 5


_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _words(text: bytes) -> list[str]:
    return text.translate(_LETTERS).decode().lower().split()


def _stem(word: str) -> str:
    return word[:STEM] + "*"


@dataclass
class AbusiveWords:
    """How strongly words speak for abuse, and how much each word of a text speaks against it.

    A beginning of words ends in ``*``.
    """

    weights: dict[str, float] = field(default_factory=dict)
    per_word: float = PER_WORD

    def found_in(self, text: bytes) -> bool:
        """Whether the text as a whole, or any ``STRETCH`` words in a row, are abusive."""
        words = _words(text)
        hits = [(i, self._strength(w)) for i, w in enumerate(words) if w in _INSULTS or w in self.weights or _stem(w) in self.weights]
        if hits and sum(strength for _, strength in hits) - self.per_word * len(words) >= EVIDENCE:
            return True
        held, first = 0.0, 0
        for i, strength in hits:
            held += strength
            while hits[first][0] <= i - STRETCH:
                held -= hits[first][1]
                first += 1
            if held >= EVIDENCE + OF_MANY:
                return True
        return False

    def _strength(self, word: str) -> float:
        return STRONGEST if word in _INSULTS else min(STRONGEST, max(self.weights.get(word, 0.0), self.weights.get(_stem(word), 0.0)))


def learn_abusive_words(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> AbusiveWords:
    """The words that set abusive texts apart, from ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    A document counts as abusive if any of its labels says so; null ids and
    null labels are ignored.  Only the drawn labels are sent to the tasks, and
    each text counts the same however long it is.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).dropna()
    share = min(1.0, LABELLED / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    drawn = drawn.groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    counted = texts.join(F.broadcast(drawn), "id").select("toxic", "text").mapInArrow(
        _count_words, "word string, abusive double, other double, texts long"
    )
    sums = counted.groupBy("word").agg(F.sum("abusive").alias("abusive"), F.sum("other").alias("other"), F.sum("texts").alias("texts"))
    long = F.char_length("word") >= STEM
    stems = sums.where(long & (F.col("texts") > 0)).groupBy(F.concat(F.substring("word", 1, STEM), F.lit("*")).alias("stem")).agg(F.count("*").alias("forms"))
    stems = stems.where(F.col("forms") >= FORMS)
    word_stem = F.when(long, F.concat(F.substring("word", 1, STEM), F.lit("*")))
    sums = sums.join(stems, word_stem == F.col("stem"), "left").groupBy(F.coalesce("stem", "word").alias("word"))
    sums = sums.agg(*[F.sum(c).alias(c) for c in ("abusive", "other", "texts")])
    sums = sums.where(F.col("texts") >= ABUSIVE_TEXTS)
    every = F.col("word") == ""  # its sums are the numbers of texts
    rows = sums.orderBy(F.desc(every), F.desc(F.col("abusive") / (F.col("other") + 0.01)), "word").limit(ENTRIES + 1).collect()
    if not rows or rows[0].word or not rows[0].other:
        return AbusiveWords()
    total, *rows = rows
    rows = [r for r in rows if r.texts >= ABUSIVE_SHARE * total.texts]
    often = {r.word: r.abusive / total.abusive for r in rows}
    ratio = {r.word: often[r.word] / ((r.other + 0.01) / total.other) for r in rows}
    listed = {w: float(np.log(x)) for w, x in ratio.items() if x >= TIMES_AS_FREQUENT}
    return AbusiveWords(listed, max(PER_WORD, sum(often[w] for w in listed)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's summed shares of the words of abusive and other texts; all words under ``""``."""
    for batch in batches:
        shares, texts = (Counter(), Counter()), Counter()
        for toxic, text in zip(batch.column("toxic").to_pylist(), texts_of(batch.column("text"))):
            words = Counter(_words(text))
            n = words.total()
            if n:
                words[""] = n
                shares[toxic > 0].update({w: k / n for w, k in words.items()})
                if toxic > 0:
                    texts.update(words.keys())
        names = list(shares[0].keys() | shares[1].keys())
        columns = [names, [float(shares[1][w]) for w in names], [float(shares[0][w]) for w in names], [texts[w] for w in names]]
        kinds = [pa.string(), pa.float64(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "abusive", "other", "texts"]
        )


def _by(value: float, good: float, bad: float) -> int:
    """Good up to one threshold, bad from the other on, no vote between them."""
    return GOOD if value <= good else BAD if value >= bad else NONE


def votes(text: bytes, abuse: AbusiveWords = AbusiveWords()) -> list[int]:
    """The labellers' votes, in the order of ``LABELLERS``."""
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=6)
    solid = max(1, len(text) - kinds[4])
    words = text.split()
    n = max(1, len(words))
    lines = [x for x in text.split(b"\n") if x.strip()]
    enough = len(words) >= 20
    return [
        _by(kinds[0] / solid, 0.01, 0.06),
        _by((kinds[2] - n) / max(1, kinds[1] + kinds[2]), 0.1, 0.4),  # besides one for each word
        _by(text.count(b" | ") / n, 0.01, 0.1),
        _by((text.count(b"!") + text.count(b"?")) / n, 0.05, 0.3),
        _by(-len(set(words)) / n, -0.5, -0.25) if enough else NONE,
        _by(-len(set(lines)) / max(1, len(lines)), -0.9, -0.5) if len(lines) > 3 else NONE,
        _by(abs(solid / n - 6), 2.5, 6) if enough else NONE,
        BAD if abuse.found_in(text) else NONE,
    ]


LABELLERS = ("symbols", "capitals", "table bars", "exclamations", "few words", "repeated lines", "word length", "abuse")
_DECISIVE = LABELLERS.index("abuse")


def _pattern(voted: list[int]) -> int:
    return sum(v * 3**i for i, v in enumerate(voted))


def _votes_of(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3


def posteriors(patterns: np.ndarray, times: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each vote pattern, given how often each occurs.

    Labellers look at different faults, so a text is good or has one main
    fault of as many kinds as there are labellers of form.  Within a kind votes
    are taken as independent, and an absent vote says nothing.  The error
    rates of a labeller on good texts and on its own fault are bounded, which
    keeps a fault that no text has from being fitted to good ones.  The start
    takes the first vote against a text for its fault.
    """
    vote = _votes_of(patterns)
    settled = vote[:, _DECISIVE] == BAD
    vote = np.delete(vote, _DECISIVE, axis=1)
    against = vote == BAD
    kinds = vote.shape[1] + 1
    share = np.full((len(patterns), kinds), 0.1 / (kinds - 1))
    share[np.arange(len(patterns)), np.where(against.any(axis=1), against.argmax(axis=1) + 1, 0)] = 0.9
    for _ in range(rounds):
        weight = share * times[:, None]
        score = np.log((weight.sum(axis=0) + 1) / (times.sum() + kinds)) * np.ones((len(patterns), 1))
        for kind in range(kinds):
            for k in range(vote.shape[1]):
                seen = np.bincount(vote[:, k], weight[:, kind], 3)
                bad = (seen[BAD] + 0.1) / (seen[BAD] + seen[GOOD] + 1)
                if kind == 0:
                    bad = min(bad, FALSE_ALARM)
                elif kind == k + 1:
                    bad = max(bad, 1 - MISSED)
                score[:, kind] += np.log(np.array([1.0, 1 - bad, bad]))[vote[:, k]]
        share = np.exp(score - score.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
    return np.where(settled, 0.0, share[:, 0])


def features(text: bytes, voted: list[int]) -> np.ndarray:
    """Shares of hashed byte pairs, one column for each vote, and a constant."""
    out = np.zeros(BUCKETS + 3 * len(LABELLERS) + 1, np.float32)
    for begin in range(0, max(0, len(text) - 1), 1 << 22):
        raw = np.frombuffer(text[begin : begin + (1 << 22) + 1], np.uint8).astype(np.uint32)
        pair = (raw[:-1] << 8 | raw[1:]) * np.uint32(0x9E3779B1) >> np.uint32(22)
        out[:BUCKETS] += np.bincount(pair, minlength=BUCKETS)
    out[:BUCKETS] = np.sqrt(out[:BUCKETS] / max(1, len(text) - 1))
    for k, vote in enumerate(voted):
        out[BUCKETS + 3 * k + vote] = 1
    out[-1] = 1
    return out


@dataclass
class QualityModel:
    """Weights of the linear scorer, and the abusive vocabulary of its labeller."""

    weights: np.ndarray
    abuse: AbusiveWords = field(default_factory=AbusiveWords)

    def score(self, text: bytes, voted: list[int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(features(text, voted) @ self.weights, -30, 30))))


def fit_quality(docs: DataFrame, text: str = "text", abuse: AbusiveWords | None = None) -> QualityModel:
    """Learn from the texts of ``docs``; no labels are needed."""
    abuse = abuse or AbusiveWords()
    nothing = QualityModel(np.zeros(BUCKETS + 3 * len(LABELLERS) + 1), abuse)
    rows = docs.select(F.col(text).alias("text")).where("text is not null").withColumn("key", F.xxhash64("text"))
    pattern = T.StructField("pattern", T.LongType())
    voted = annotate(rows, "text", ["key"], [pattern], lambda: lambda texts: [[_pattern(votes(t, abuse)) for t in texts]])
    distinct = voted.groupBy("pattern", "key").agg(F.count("*").alias("copies"))
    distinct = snapshot(distinct, f"{new_run_dir(docs.sparkSession, 'quality')}/votes")
    counts = distinct.groupBy("pattern").agg(F.sum("copies"), F.count("*")).orderBy("pattern").collect()
    if not counts:
        return nothing
    patterns, times, texts = np.array(counts, np.int64).T
    good = dict(zip(patterns.tolist(), posteriors(patterns, times).tolist()))

    drawn = _draw(distinct, patterns, times, texts)
    chosen = docs.sparkSession.createDataFrame([(key,) for key in drawn], "key long")
    fields = [T.StructField("x", T.ArrayType(T.DoubleType())), T.StructField("good", T.DoubleType())]

    def start():
        def compute(texts):
            voted = [votes(t, abuse) for t in texts]
            return [[features(t, v).astype(np.float64) for t, v in zip(texts, voted)], [good[_pattern(v)] for v in voted]]

        return compute

    once = rows.join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    sample = annotate(once, "text", ["key"], fields, start).toArrow()
    keys = sample.column("key").to_numpy()
    order = np.argsort(keys)  # the same whatever order rows arrive in
    x = sample.column("x").combine_chunks().flatten().to_numpy().reshape(len(keys), -1)[order]
    weight = np.array([drawn[key] for key in keys[order].tolist()])
    return QualityModel(_logistic(x, sample.column("good").to_numpy()[order], weight), abuse)


def _draw(distinct: DataFrame, patterns: np.ndarray, times: np.ndarray, texts: np.ndarray) -> dict[int, float]:
    """Keys of the texts to fit on, with their weights; those of a pattern add up to its share of all texts.

    Half of the sample is dealt by how often the patterns occur, half evenly.
    Each pattern gives its first texts in the order of their hashes.
    """
    share = times / times.sum()
    most = np.ceil(SAMPLE / 2 * (share + 1 / len(patterns)))
    limit = np.minimum(1.0, (most + 5 * np.sqrt(most) + 5) / texts) * (1 << 30)  # holds that many texts almost surely
    limits = distinct.sparkSession.createDataFrame(list(zip(patterns.tolist(), limit.tolist())), "pattern long, most double")
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30))
    near = distinct.join(F.broadcast(limits), "pattern").where(place <= F.col("most")).select("pattern", place, "key", "copies")
    held: dict[int, list] = {}
    for found, _, key, copies in sorted(map(tuple, near.collect())):
        held.setdefault(found, []).append((key, copies))
    weights = {}
    for found, part, n in zip(patterns.tolist(), share.tolist(), most.astype(int).tolist()):
        taken = held.get(found, [])[:n]
        total = sum(copies for _, copies in taken)
        weights |= {key: part * copies / total for key, copies in taken}
    return weights


def _logistic(x: np.ndarray, target: np.ndarray, weight: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Weights that fit soft labels, by Newton steps with a small penalty on byte pairs.

    Votes bear next to no penalty.  So the mean score of the texts with a vote
    is the mean of their labels, however rare the vote is.
    """
    weight = weight / weight.sum()
    penalty = np.full(x.shape[1], 1e-9)
    penalty[:BUCKETS] = 1e-4
    weights = np.zeros(x.shape[1])

    def loss(weights: np.ndarray) -> float:
        z = x @ weights
        return float(weight @ (np.logaddexp(0, z) - target * z) + penalty @ weights**2 / 2)

    now = loss(weights)
    for _ in range(rounds):
        found = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (weight * (found - target)) + penalty * weights
        curve = (x * (weight * found * (1 - found))[:, None]).T @ x
        curve[np.diag_indices_from(curve)] += penalty
        step, size = np.linalg.solve(curve, slope), 1.0
        while (then := loss(weights - size * step)) > now and size > 1e-4:
            size /= 2
        if then > now:
            break
        weights, gained, now = weights - size * step, now - then, then
        if gained < 1e-9:
            break
    return weights


def judge_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``quality`` (0 to 1), ``weak_votes`` and ``accepted`` (at least 0.5).

    A null text, one without a word and one with a vote for abuse have quality
    0 and are not accepted.
    ``weak_votes`` names the labellers that voted against the text.  Kept
    columns with one of the new names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = [
        T.StructField("quality", T.DoubleType()),
        T.StructField("weak_votes", T.ArrayType(T.StringType())),
        T.StructField("accepted", T.BooleanType()),
    ]

    def start():
        model = sent.value

        def compute(texts):
            voted = [votes(t or b"", model.abuse) for t in texts]
            judged = [t and t.strip() and v[_DECISIVE] != BAD for t, v in zip(texts, voted)]
            scores = np.array([model.score(t, v) if j else 0.0 for t, v, j in zip(texts, voted, judged)])
            against = [[n for n, v in zip(LABELLERS, row) if v == BAD] for row in voted]
            return [scores, against, scores >= 0.5]

        return compute

    return annotate(docs, text, keep, fields, start)


def of_good_quality(docs: DataFrame, text: str = "text", abuse: AbusiveWords | None = None) -> DataFrame:
    """``docs`` without the texts that the classifier, learned from ``docs``, rejects."""
    held = set_apart(docs)
    found = judge_quality(held, fit_quality(docs, text, abuse), held.columns, f"doc_{text}")
    return put_back(found.where("accepted"), docs.columns)
