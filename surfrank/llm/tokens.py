"""Token counts of whole texts under a word-level BPE vocabulary.

Texts are cut at white space, and every distinct piece is counted once per
cache.  The merges of many pre-tokens run together: symbols lie in one flat
array, each sequence's lowest-ranked pair is found at once and merged
everywhere it occurs, and the surviving symbols are counted.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.llm.columns import annotate, slices

CACHED = 400_000  # distinct pieces that a task remembers
_NEVER = np.iinfo(np.int64).max


class Merges:
    """Merge rules of a tokenizer file of kind BPE with word ends and lower case."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or model["end_of_word_suffix"] is None:
            raise ValueError("not a lower-casing BPE tokenizer with word ends")
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

        vocab, end = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[c] for c in symbols])
        self.last = np.array([vocab[c + end] for c in symbols])
        self.size = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs])
        right = np.array([vocab[b] for _, b in pairs])
        self.made = np.array([vocab[a + b] for a, b in pairs])
        key = left * self.size + right
        self.rank_of = np.argsort(key, kind="stable")
        self.keys = key[self.rank_of]
        # A merge whose result takes part in an earlier rule is applied one at a time.
        earliest = np.full(self.size, _NEVER)
        np.minimum.at(earliest, left, np.arange(len(pairs)))
        np.minimum.at(earliest, right, np.arange(len(pairs)))
        self.single = earliest[self.made] < np.arange(len(pairs))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], _NEVER)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each (non-empty) pre-token when no pair can be merged."""
        counts = np.zeros(len(words), np.int64)
        if not words:
            return counts
        raw = np.frombuffer(b"".join(words), np.uint8)
        length = np.array([len(w) for w in words])
        symbol = self.inner[raw]
        ends = np.cumsum(length) - 1
        symbol[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(words)), length)
        rank = np.full(len(symbol), _NEVER)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self.ranks(symbol[inside], symbol[inside + 1])
        while len(symbol):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            length = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NEVER
            if done.any():
                counts[owner[starts[done]]] = length[done]
                stay = np.repeat(~done, length)
                symbol, owner, rank = symbol[stay], owner[stay], rank[stay]
                lowest, length = lowest[~done], length[~done]
                if not len(symbol):
                    break
            lowest = np.repeat(lowest, length)
            at = self._chosen(np.flatnonzero(rank == lowest), owner, lowest)
            symbol[at] = self.made[lowest[at]]
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))  # places once the right halves are gone
            symbol, owner, rank = symbol[stay], owner[stay], rank[stay]
            changed = np.unique(np.concatenate((at, at[at > 0] - 1)))
            inner = changed < len(symbol) - 1
            inner[inner] = owner[changed[inner]] == owner[changed[inner] + 1]
            rank[changed[~inner]] = _NEVER
            changed = changed[inner]
            rank[changed] = self.ranks(symbol[changed], symbol[changed + 1])
        return counts

    def _chosen(self, hits: np.ndarray, owner: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """The hits to merge now: none overlaps another, and single merges go one by one."""
        new_run = np.concatenate(([True], (np.diff(hits) != 1) | (owner[hits[1:]] != owner[hits[:-1]])))
        first = np.flatnonzero(new_run)
        within = np.arange(len(hits)) - np.repeat(first, np.diff(np.append(first, len(hits))))
        first_of_word = np.concatenate(([True], owner[hits[1:]] != owner[hits[:-1]]))
        return hits[(within % 2 == 0) & (first_of_word | ~self.single[lowest[hits]])]

    def count_pieces(self, pieces: list[bytes]) -> list[int]:
        """Tokens of texts that hold no ASCII white space."""
        words: list[bytes] = []
        owner: list[int] = []
        extra = np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            text = piece.decode()
            parts = [text]
            if self.special and "<" in text:
                extra[i] = len(self.special.findall(text))
                parts = self.special.split(text)
            for part in parts:
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # sigma has one lower case here
                found = self.pattern.findall(part.lower())
                words.extend(w.encode() for w in found)
                owner.extend([i] * len(found))
        distinct = list(dict.fromkeys(words))
        tokens: dict[bytes, int] = {}
        for begin, end in slices(distinct, 1 << 20):
            tokens.update(zip(distinct[begin:end], self.count(distinct[begin:end]).tolist()))
        np.add.at(extra, np.array(owner, np.int64), np.array([tokens[w] for w in words], np.int64))
        return extra.tolist()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts are those of the tokenizer library for ``tokenizer_file`` without
    begin or end tokens; special strings inside a text are one token each.
    Null texts count as empty.  ``tokenizer_file`` is read where the job is
    started and sent to the tasks.  Other columns are ignored.
    """
    with open(tokenizer_file, "rb") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]

    def start():
        merges = Merges(sent.value)
        known: dict[bytes, int] = {}

        def compute(texts):
            tokens: list[int] = []
            for begin, end in slices(texts):
                split = [(t or b"").split() for t in texts[begin:end]]
                if len(known) > CACHED:
                    known.clear()
                new = list(set().union(*split).difference(known))
                known.update(zip(new, merges.count_pieces(new)))
                tokens.extend(sum(map(known.__getitem__, pieces)) for pieces in split)
            return [[len(t or b"") for t in texts], tokens]

        return compute

    docs = docs.select(F.col(doc_id), F.col(text))
    return annotate(docs, text, [doc_id], fields, start).withColumn("over_limit", F.col("n_tokens") > limit)
