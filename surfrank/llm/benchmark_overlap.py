"""Finding and removing benchmark text in training documents.

The benchmark's items are normalised to words and put into one generalised
suffix automaton.  A document's words are streamed through it, which gives at
every word the length of the longest match that ends there.  A word is hit if
it lies in a match of at least 13 words of one item, or in a whole item that
is shorter than that.
"""

from __future__ import annotations


import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.llm.columns import annotate, free_name, put_back, set_apart
from surfrank.session import new_run_dir, snapshot

WINDOW = 13
MOST_PERCENT = 5
#: Benchmark words that one automaton holds; a larger benchmark takes several passes.
WORDS_AT_ONCE = 200_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_LETTERS).split()


class Matcher:
    """Suffix automaton over the word sequences of items ``(id, words)``."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(i, [self.number.setdefault(w, len(self.number)) for w in words]) for i, words in items if words]
        self.shortest = min([window, *(len(words) for _, words in coded)])
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)

        n = len(self.link)
        self.start = [0] * n  # the state whose shortest match is within the window
        for s in sorted(range(1, n), key=self.length.__getitem__):
            if self.length[s] >= window:
                self.start[s] = s if self.length[self.link[s]] < window else self.start[self.link[s]]
        self.items: dict[int, set] = {}  # of the windows of a state
        self.whole: dict[int, tuple[int, set]] = {}  # states of items shorter than a window
        for item, words in coded:
            s = 0
            for k, word in enumerate(words, 1):
                s = self.step[s][word]
                if k >= window:
                    self.items.setdefault(self.start[s], set()).add(item)
            if len(words) < window:
                self.whole.setdefault(s, (len(words), set()))[1].add(item)
        self.shorter = [-1] * n  # nearest state of a whole short item among the suffixes
        for s in sorted(range(n), key=self.length.__getitem__):
            self.shorter[s] = s if s in self.whole else self.shorter[self.link[s]] if s else -1

    def _extend(self, last: int, word: int) -> int:
        step, link, length = self.step, self.link, self.length
        if word in step[last]:
            q = step[last][word]
            return q if length[q] == length[last] + 1 else self._split(last, word, q)
        new = self._state({}, length[last] + 1)
        while last >= 0 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last < 0:
            link[new] = 0
        else:
            q = step[last][word]
            link[new] = q if length[q] == length[last] + 1 else self._split(last, word, q)
        return new

    def _state(self, step: dict[int, int], length: int) -> int:
        self.step.append(step)
        self.link.append(0)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, last: int, word: int, q: int) -> int:
        copy = self._state(dict(self.step[q]), self.length[last] + 1)
        self.link[copy], self.link[q] = self.link[q], copy
        while last >= 0 and self.step[last].get(word) == q:
            self.step[last][word] = copy
            last = self.link[last]
        return copy

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Hit stretches ``(begin, end)`` of ``words``, and the ids of the items found."""
        spans: list[tuple[int, int]] = []
        found: set = set()
        known = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known >= 0, [False])).view(np.int8)))
        for begin, end in edges.reshape(-1, 2):
            if end - begin >= self.shortest:
                self._run(known[begin:end].tolist(), int(begin), spans, found)
        return spans, found

    def _run(self, run: list[int], begin: int, spans: list, found: set) -> None:
        step, link, length, window = self.step, self.link, self.length, self.window
        state = matched = 0
        for at, word in enumerate(run, begin + 1):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if word in step[state]:
                state = step[state][word]
                matched += 1
            long = 0
            if matched >= window:
                long = window
                found |= self.items[self.start[state]]
            s = self.shorter[state]
            while s >= 0:
                size, items = self.whole[s]
                if size <= matched:
                    long = max(long, size)
                    found |= items
                s = self.shorter[link[s]] if s else -1
            if long:
                first = at - long
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at))


def _matchers(benchmark: DataFrame, item_id: str, text: str):
    """Matchers that together hold every item, each bounded by ``WORDS_AT_ONCE``."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // (2 * WORDS_AT_ONCE)  # a word and its separator take two characters at least
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    for k in range(parts):
        rows = items.where(part == k).toLocalIterator()
        yield Matcher([(r.id, words_of(r.text.encode())) for r in rows])


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Columns ``keep`` with ``n_words``, ``spans`` and ``items`` of every document.

    ``spans`` are the hit stretches as word positions (``begin`` included,
    ``end`` not), ``items`` the ids of the benchmark items found, as strings.
    Null texts have no words.  An item without an id hits words but is not
    named.  Kept columns that have one of the new names are replaced.
    """
    span = T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(span)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
    context = docs.sparkSession.sparkContext
    passes = 0
    for matcher in _matchers(benchmark, item_id, item_text):
        sent = context.broadcast(matcher)

        def start(sent=sent):
            matcher = sent.value

            def compute(texts):
                rows = []
                for t in texts:
                    words = words_of(t or b"")
                    spans, items = matcher.match(words)
                    rows.append((len(words), [{"begin": a, "end": b} for a, b in spans], sorted(items - {None})))
                return list(zip(*rows)) if rows else [[], [], []]

            return compute

        if not passes:
            result = annotate(docs, text, list(dict.fromkeys([*keep, text])), fields, start)
        else:  # add what the next part of the benchmark finds to what the others found
            result = snapshot(result, f"{new_run_dir(docs.sparkSession, 'benchmark-overlap')}/{passes}")
            earlier = [free_name(result, "earlier_spans"), free_name(result, "earlier_items")]
            held = result.withColumnsRenamed(dict(zip(["spans", "items"], earlier)))
            result = annotate(held, text, held.columns, fields, start)
            result = result.withColumns(
                {"spans": F.concat("spans", earlier[0]), "items": F.array_union("items", earlier[1])}
            ).drop(*earlier)
        passes += 1
    if passes > 1:
        result = result.withColumn("spans", _merged(F.col("spans")))
    return result.select(*[f"`{c}`" for c in keep if c.lower() not in ("n_words", "spans", "items")], "n_words", "spans", "items")


def _merged(spans):
    """Overlapping and touching spans made one."""
    begins_new = lambda done, x: (F.size(done) == 0) | (F.element_at(done, -1)["end"] < x["begin"])
    longer = lambda last, x: F.struct(last["begin"].alias("begin"), F.greatest(last["end"], x["end"]).alias("end"))
    empty = F.array().cast("array<struct<begin:bigint,end:bigint>>")
    return F.aggregate(
        F.array_sort(spans),
        empty,
        lambda done, x: F.when(begins_new(done, x), F.concat(done, F.array(x))).otherwise(
            F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer(F.try_element_at(done, F.lit(-1)), x)))
        ),
    )


def hit_words(spans: str = "spans"):
    """Number of hit words of merged ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def is_contaminated(n_hit, n_words):
    """Hit words make up at least five per cent of the document's words."""
    return (n_hit > 0) & (100 * n_hit >= MOST_PERCENT * n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, longest: int | None = None, text: str = "text") -> DataFrame:
    """``docs`` without contaminated documents; all columns stay.

    With ``longest``, hit stretches of more than that many words are also cut
    out of the documents that remain.  All other texts stay as they are.
    """
    held = set_apart(docs)
    found = benchmark_overlap(held, benchmark, held.columns, f"doc_{text}")
    found = found.where(~is_contaminated(hit_words(), F.col("n_words")))
    if longest is not None:
        cut = F.udf(lambda t, spans: cut_spans(t, spans, longest), "string")
        some = F.exists("spans", lambda s: s["end"] - s["begin"] > longest)
        found = found.withColumn(f"doc_{text}", F.when(some, cut(f"doc_{text}", "spans")).otherwise(F.col(f"doc_{text}")))
    return put_back(found, docs.columns)


def cut_spans(text: str | None, spans, longest: int) -> str | None:
    """``text`` without the spans of more than ``longest`` words."""
    if text is None:
        return None
    raw = text.encode()
    at = [m.span() for m in _WORD.finditer(raw.lower())]
    out, begin = [], 0
    for s in spans:
        if s["end"] - s["begin"] > longest:
            out.append(raw[begin : at[s["begin"]][0]])
            begin = at[s["end"] - 1][1]
    return b"".join([*out, raw[begin:]]).decode()


