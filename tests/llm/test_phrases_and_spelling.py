"""Phrases, spelling variants and token files against plain computations.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from surfrank.llm import collocations, spelling, token_files
from surfrank.session import snapshot


def phrases_of_texts(rows, least, most):
    """What ``collocations`` returns, counted phrase by phrase."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        pieces = [
            re.findall(r"[^ \t]+", piece)
            for own, text in rows
            if (own or "und") == lang and text is not None
            for piece in re.split(r"[.,;:!?\n-\r]", text.translate(lower))
        ]
        n = sum(map(len, pieces))
        f = Counter(tuple(p[i : i + k]) for p in pieces for k in range(1, 6) for i in range(len(p) - k + 1))
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in found.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


def corpus():
    rng = random.Random(4)
    common = ["New York", "new YORK city", "a", "b", "c É", "é", "of the old town", "x x x", "\t", "漢字 ,", "e!", "rare"]
    rows = [("en", " ".join(rng.choice([*common, f"w{rng.randrange(3000)}"]) for _ in range(150))) for _ in range(60)]
    rows += [(lang, text) for lang, (_, text) in zip(["fr", None, "und"] * 10, rows)] + rows[:5]
    return rows + [(None, None), ("fr", ""), ("de", " \n. "), ("en", "a b " * 4000), ("en", "one two three. " * 900)]


def test_collocations_equal_plain_counts(spark):
    table = spark.createDataFrame([(*r, 1, 2, "z") for r in corpus()], "lang string, text string, n long, slot long, phrase string")
    found = collocations.collocations(table, least=12, most=40)
    assert sorted(map(tuple, found.collect())) == phrases_of_texts(corpus(), 12, 40)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "_STRETCH", 2000)
    texts = [text for _, text in corpus() if text is not None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(range(len(texts)))], names=["text", "lang"])
    found = {}
    for text, ends, owners in collocations._stretches(batch):
        for begin, end, owner in zip([0, *ends], ends, owners):
            found.setdefault(owner, []).append(text[begin : end - 1])
    assert max(map(len, found.values())) > 3
    for i, text in enumerate(texts):
        pieces = [piece.split() for part in found.get(i, []) for piece in part.split(b"\n")]
        assert [p for p in pieces if p] == [p.split() for p in text.encode().translate(collocations._PLAIN).split(b"\n") if p.split()]


def test_collocation_scores_pass_64_bits(spark, monkeypatch):
    counts = [("en", "", 0, 3 * 10**15), ("en", "a", 1, 10**13), ("en", "b", 1, 10**12 + 7), ("en", "a b", 2, 10**12)]
    table = spark.createDataFrame(counts, "lang string, phrase string, words int, a long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: table)
    (row,) = collocations.collocations(table).collect()
    assert row.score == 1000 * 10**12 * 3 * 10**15 // (10**13 * (10**12 + 7))


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def one_edit(word):
    letters = "abcdeé"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


@pytest.mark.parametrize("common", [300, 2])
def test_spelling_variants_equal_all_single_edits(spark, monkeypatch, common):
    monkeypatch.setattr(spelling, "COMMON", common)
    rng = random.Random(8)
    words = {"".join(rng.choices("abcdeé", k=rng.choice([3, 5, 6, 6, 7, 8, 11]))) for _ in range(1500)}
    words |= {"".join(rng.choices("ab", k=k)) for k in (3, 6, 7, 8, 9, 17, 18) for _ in range(60)} | {"a" * k for k in range(3, 30)}
    words |= {"ab" * 9000, "ab" * 9000 + "a"}
    counts = {w: int(5 * 1.5 ** rng.randrange(0, 14)) for w in words}
    counts |= {"abcab": 4}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9 + [("",)] * 9
    table = spark.createDataFrame(rows, "word string").repartition(4)
    found = {r.word: r for r in spelling.spelling_variants(table, least_letters=3).collect()}
    kept = {w: n for w, n in counts.items() if n >= 5}
    assert found.keys() == kept.keys()
    form = {}
    for w, n in kept.items():
        near = sorted((-kept[x], x) for x in one_edit(w) if x in kept) if len(w) < 100 else [(-kept[x], x) for x in kept if len(x) > 100 and x != w]
        strong = near and -near[0][0] >= 5 * n
        form[w] = near[0][1] if strong else None
        assert (found[w].n, found[w].n_near, found[w].form, found[w].form_n) == (n, len(near), form[w], -near[0][0] if strong else None)
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        assert found[w].root == root


def test_index_of_words_is_not_sent_whole(spark, scratch_dir):
    words = spark.createDataFrame([("planet", 9), ("planes", 7)], "word string, n long")
    near = spelling.near_words(snapshot(words, f"{scratch_dir}/words"))  # a file has a size to estimate from
    assert "BroadcastExchange" not in near._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in near.collect()] == [("planes", 7, "planet", 9)]


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été, l'ÉCOLE x2y", "z"), (2, None, "z"), (3, " 12", "z")], "doc_id long, text string, word string")
    found = spelling.word_occurrences(docs, ["doc_id", "word"]).collect()
    assert [tuple(r) for r in found] == [(1, w) for w in ("Été", "l", "École", "x", "y")]


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(6)
    signs = "aab é’ΣσİßŁ'sre<|endoftext|>　 漢字🙂 \n\t0129,.!$thing\x1c\x0b́"
    texts = [None, "", " ", "I'll x<|endoftext|>y <|endoftext|>", "word " * 300_000, "ab" * 3000]
    texts += ["".join(rng.choices(signs, k=60)) for _ in range(400)]
    ids = [None if i == 7 else 3 * i if i % 9 else 12 for i in range(len(texts))]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, part string, place long")
    folder = f"{scratch_dir}/tokens"
    token_files.write_token_ids(rows.repartition(5), file, folder, end_id=1)
    found = sorted(token_files.read_token_ids(spark, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(file)
    want = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in zip(ids, texts)]
    assert [r.doc_id for r in found] == sorted(ids, key=lambda i: -1 if i is None else i)
    assert sorted((r.doc_id or -1, r.tokens) for r in found) == sorted((i or -1, t) for i, t in want)
    stream = [t for r in found for t in r.tokens]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]

    for begin, end in ((0, 5), (7, 9000), (len(stream) - 3, len(stream) + 9), (4, 4), (len(stream), len(stream) + 1)):
        part = sorted(token_files.read_stretch(spark, folder, begin, end).collect(), key=lambda r: r.start)
        assert [t for r in part for t in r.tokens] == stream[begin:end]
        assert not part or part[0].start == begin

    sums = {r.start: r.ids_crc32 for r in token_files.with_checksum(token_files.read_token_ids(spark, folder)).collect()}
    assert all(sums[r.start] == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in found)


def test_token_files_are_laid_out_for_parts(spark, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame([(i, "some words here") for i in range(300)], "doc_id long, text string")
    token_files.write_token_ids(rows, file, f"{scratch_dir}/tokens", end_id=1)
    group = pq.ParquetFile(sorted(glob.glob(f"{scratch_dir}/tokens/part-*"))[0]).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and columns["doc_id"].has_offset_index
    assert any("DICTIONARY" in e for e in columns["tokens.list.element"].encodings)


def test_token_files_of_nothing(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_ids(spark.createDataFrame([], "doc_id long, text string"), file, f"{scratch_dir}/none", end_id=1)
    assert token_files.read_token_ids(spark, f"{scratch_dir}/none").collect() == []
