"""Token ids of documents in Parquet files that can be read in parts.

Documents lie in ascending order of their id, over the files and within them.
Every row holds one document: its ids as a list, and beside them its length
and its place in the file, so that positions and lengths are read without
touching any ids.

The files use what Parquet offers for such data.  Token ids come from a small
vocabulary and are stored as dictionary codes; document ids and places grow
steadily and are stored as deltas.  Row groups are small and pages carry an
index, so a reader that asks for some documents skips the rest.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.llm.columns import Texts, slices, texts_of

ROW_GROUP = 16 << 20  # bytes
PAGE = 128 << 10  # bytes
CACHED_BYTES = 24 << 20  # text of the distinct pieces that a task remembers
CACHED = 500_000  # and their number
_AT_ONCE = 500  # words that are encoded in one text

_IDS = "tokens.list.element"
_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": ROW_GROUP,
    "parquet.page.size": PAGE,
    "parquet.enable.dictionary": "false",
    f"parquet.enable.dictionary#{_IDS}": "true",
    f"parquet.dictionary.page.size#{_IDS}": 1 << 20,
}


_SPACE, _POINT, _PLAIN = np.zeros((3, 256), bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POINT[list(b".,;:!?")] = True  # a token of its own behind a letter or digit
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class Encoder:
    """Encodes whole texts with a tokenizer, each distinct piece of text once.

    For tokenizers that look at the words between white space one by one, in
    small letters, and take letters and punctuation apart.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("the tokenizer does not mark the ends of words")
        vocab = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocab.values()) + 1, bool)
        self.closes[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        """Start an empty store: the number of every known piece, and where its ids lie in one long array."""
        self.known: dict[str, int] = {}
        self.text_held = 0
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        ids: list[list[int]] = []
        for i in range(0, len(pieces), 100):  # the tokenizer's own results take much more memory than the ids
            ids.extend(e.ids for e in self.tokenizer.encode_batch_fast(pieces[i : i + 100], add_special_tokens=False))
        return ids

    def _learn(self, pieces: list[str]) -> None:
        # A word of plain letters ends where a token closes it, so many are encoded in one go.
        plain = [p for p in pieces if p.isalpha() and max(p) <= "ÿ"]
        rows = [" ".join(plain[i : i + _AT_ONCE]) for i in range(0, len(plain), _AT_ONCE)]
        ids = np.array([i for row in self._encode(rows) for i in row], np.int32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(plain):
            raise ValueError("the tokenizer does not close every word")
        others = [p for p in pieces if not (p.isalpha() and max(p) <= "ÿ")]
        made = self._encode(others)
        sizes = np.cumsum([len(m) for m in made], dtype=np.int64)
        self.known.update(zip([*plain, *others], range(len(self.known), len(self.known) + len(pieces))))
        before = len(self.ids)
        self.ids = np.concatenate((self.ids, ids, np.array([i for m in made for i in m], np.int32)))
        self.ends = np.concatenate((self.ends, before + ends, before + len(ids) + sizes))
        self.text_held += sum(map(len, pieces))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and how many each text has; null counts as empty."""
        joined = b"\n".join(t or b"" for t in texts)
        if b"<" not in joined:  # which may begin a special token
            joined = joined.lower()
        raw = np.frombuffer(joined, np.uint8)
        solid = ~_SPACE[raw]
        cut = solid.copy()
        cut[1:] &= ~solid[:-1] | (_POINT[raw[1:]] & _PLAIN[raw[:-1]])
        begins = np.flatnonzero(cut)
        offsets = np.append(np.cumsum(solid)[begins] - 1, np.count_nonzero(solid)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw[solid])]
        coded = pa.Array.from_buffers(pa.string(), len(begins), buffers).dictionary_encode()

        pieces = coded.dictionary.to_pylist()
        if self.text_held > CACHED_BYTES or len(self.known) > CACHED:
            self._forget()
        self._learn([p for p in pieces if p not in self.known])
        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        starts, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        upto = np.concatenate(([0], np.cumsum(size)))
        at = np.arange(upto[-1]) + np.repeat(starts - upto[:-1], size)
        text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
        return self.ids[at], np.diff(upto[np.searchsorted(begins, text_ends)], prepend=0)


def write_token_ids(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text of ``docs`` and write its ids, closed by ``end_id``, to ``folder``.

    Ids are those of the tokenizer library without begin or end tokens of its
    own.  Null and empty texts have only the end id.  Rows with a null id come
    first, and repeated ids keep all their rows.  ``tokenizer_file`` is read
    where the job is started.  Other columns are ignored.  The folder must be new.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[doc_id].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", kind),
            T.StructField("part", T.IntegerType()),
            T.StructField("place", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = Encoder(sent.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = texts_of(batch.column("text"))
            for begin, end in slices(texts, 1 << 20):
                ids, sizes = encoder.encode(texts[begin:end])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                columns = [
                    batch.column("doc_id").slice(begin, end - begin),
                    pa.array(np.full(end - begin, part, np.int32)),
                    pa.array(place + offsets[:-1]),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                ]
                place += int(offsets[-1])
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]  # so that many rows of one id can be split, too
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.mapInArrow(run, schema).write.options(**_LAYOUT).parquet(folder)


def _files(rows: DataFrame) -> DataFrame:
    """``part, before, held``: for each file the ids before it and in it (one row a file)."""
    held = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("part")) - F.col("held")
    return held.select("part", before.alias("before"), "held")


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of every document; ``start`` counts the ids of all before it.

    Only the columns that are asked for are read.
    """
    rows = spark.read.parquet(folder)
    return rows.join(_files(rows), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "tokens"
    )


def read_stretch(spark: SparkSession, folder: str, begin: int, end: int) -> DataFrame:
    """The ids from ``begin`` up to ``end`` of all documents in a row, as ``start, tokens`` by document.

    Reads only the files and row groups that hold them.
    """
    rows = spark.read.parquet(folder)
    touched = _files(rows).where((F.col("before") < end) & (F.col("before") + F.col("held") > begin))
    edges = touched.agg(F.min_by(F.struct("part", "before"), "part"), F.max_by(F.struct("part", "before"), "part")).first()
    if edges[0] is None or begin >= end:
        return read_token_ids(spark, folder).where("false").select("start", "tokens")
    (first, before_first), (last, before_last) = edges
    part, place = F.col("part"), F.col("place")
    wanted = rows.where((part >= first) & (part <= last))
    wanted = wanted.where((part > first) | (place + F.col("n_tokens") > begin - before_first))
    wanted = wanted.where((part < last) | (place < end - before_last))
    found = wanted.join(touched, "part").select((F.col("before") + place).alias("own"), "n_tokens", "tokens")
    skip = F.greatest(F.lit(begin) - F.col("own"), F.lit(0))
    stop = F.least(F.lit(end) - F.col("own"), F.col("n_tokens"))
    return found.select((F.col("own") + skip).alias("start"), F.slice("tokens", (skip + 1).cast("int"), (stop - skip).cast("int")).alias("tokens"))


def with_checksum(rows: DataFrame) -> DataFrame:
    """``rows`` with ``ids_crc32`` in place of ``tokens``: the CRC-32 of the ids as little-endian 32-bit numbers."""
    kept = [c for c in rows.columns if c != "tokens"]
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField("ids_crc32", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids = np.asarray(tokens.values).astype("<u4", copy=False)
            ends = np.asarray(tokens.offsets)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums, pa.int64())], names=schema.names)

    return rows.select(*kept, "tokens").mapInArrow(run, schema)
