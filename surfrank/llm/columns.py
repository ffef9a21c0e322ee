"""Adding columns that Python computes from a text column, one pass per task.

The operators of this package read whole texts as UTF-8 bytes in Arrow
batches.  Only the columns a caller asks for travel to Python and back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Texts = list  # of bytes, or None for a null text


def texts_of(column: pa.Array) -> Texts:
    """The values of a string column as UTF-8 bytes (None for null)."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first numbered form of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    name, n = wanted, 1
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def set_apart(df: DataFrame, prefix: str = "doc_") -> DataFrame:
    """``df`` with every column renamed at once, so that no new column can clash with one of them."""
    return df.select(*[F.col(f"`{c}`").alias(prefix + c) for c in df.columns])


def put_back(df: DataFrame, columns: Sequence[str], prefix: str = "doc_") -> DataFrame:
    """The columns that ``set_apart`` renamed, under their own names."""
    return df.select(*[F.col(f"`{prefix}{c}`").alias(c) for c in columns])


def slices(texts: Texts, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most_bytes`` of text each (one row at least)."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= most_bytes:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def annotate(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: Sequence[T.StructField],
    start: Callable[[], Callable[[Texts], Sequence]],
) -> DataFrame:
    """Columns ``keep`` of ``df`` followed by ``fields`` computed from column ``text``.

    ``start`` runs once in each task and returns the function that maps a list
    of texts to one sequence of values per field.  A kept column that has the
    name of a new field is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in keep] + list(fields))
    kinds = [_arrow_type(f.dataType) for f in fields]
    names = [*keep, *(f.name for f in fields)]

    wanted = list(dict.fromkeys([*keep, text]))
    place = {c: i for i, c in enumerate(wanted)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            added = [pa.array(v, kind) for v, kind in zip(compute(texts_of(batch.column(place[text]))), kinds)]
            yield pa.RecordBatch.from_arrays([*(batch.column(place[c]) for c in keep), *added], names=names)

    # Numbered names, because Python functions over a table take no names with dots.
    return df.select(*[df[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(wanted)]).mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind])
    return {
        T.LongType(): pa.int64(),
        T.IntegerType(): pa.int32(),
        T.DoubleType(): pa.float64(),
        T.BooleanType(): pa.bool_(),
        T.StringType(): pa.string(),
        T.BinaryType(): pa.binary(),
    }[kind]


# Polynomial hashing of words: every byte value has a fixed random 64-bit
# number, and a word's hash is its polynomial in an odd base, modulo 2**64.
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STRETCH = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int) -> np.ndarray:
    if base not in _powers:
        steps = np.full(_STRETCH + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of ``text``, A-Z lower-cased.

    Words are the runs of bytes between blanks, tabs and line breaks.
    """
    text = text.lower()
    if len(text) <= _STRETCH:
        return _stretch_hashes(text)
    parts, begin = [], 0
    while begin < len(text):
        end = begin + _STRETCH
        if end < len(text):
            cut = max(text.rfind(c, begin, end) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if cut < 0:  # one word longer than a stretch
                rest = text[begin:].split(None, 1)
                parts.append(np.array([hash_long_word(rest[0])], np.uint64))
                begin = len(text) - len(rest[1]) if len(rest) > 1 else len(text)
                continue
            end = cut + 1
        parts.append(_stretch_hashes(text[begin:end]))
        begin = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def hash_long_word(word: bytes) -> int:
    """The hash of a word that is longer than one stretch, from its pieces."""
    total = np.uint64(len(word))
    with np.errstate(over="ignore"):
        for i in range(0, len(word), _STRETCH):
            piece = _BYTE[np.frombuffer(word[i : i + _STRETCH], np.uint8)]
            total = mix(np.array([total + (piece * _power_table(_BASE)[: len(piece)]).sum(dtype=np.uint64)]))[0]
    return int(total)


def _stretch_hashes(text: bytes) -> np.ndarray:
    raw = np.frombuffer(text, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True])).view(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _power_table(_BASE)[: len(raw)], out=total[1:])
    return mix((total[ends] - total[begins]) * _power_table(_INVERSE)[begins])


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; of all words if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    return np.unique(mix(total))
