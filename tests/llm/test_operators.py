"""Corpus operators on small made-up tables with odd rows, against plain computations.

All texts, addresses and abuse here are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surfrank.llm import (
    benchmark_overlap as overlap,
    language,
    mixing,
    near_documents,
    near_vectors,
    quality,
    suffix_tree,
    tokens,
    url_filter,
    web_archive,
)

#: Columns that documents may carry besides their own, with names that operators use.
CLASHES = "n_tokens long, score string, kept string, id string, rep long, word string, spans string"


def make_docs(spark, texts, extra=""):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", i, "x", None, "y", 7, "w", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {CLASHES}")


def prose(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text, share, seed):
    rng = random.Random(seed)
    return " ".join(f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def test_near_documents_match_all_pairs(spark):
    base = prose(1, 150)
    texts = [None, "", " \n", "One two", "one TWO", "one two three four five"]
    texts += [base, base, base.upper()] + [edited(base, 0.03, k) for k in range(60)]
    texts += [prose(k, 80) for k in range(2, 20)] + [prose(99, 30_000), prose(99, 30_000) + " end"]
    found = by_id(near_documents.near_duplicates(make_docs(spark, texts)))
    sets = [shingles(t) for t in texts]
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(range(len(texts)), links)
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in found.items())


def test_one_document_of_each_group_stays(spark):
    docs = make_docs(spark, [prose(1, 50), prose(1, 50), None, prose(2, 50)])
    nameless = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    kept = near_documents.without_near_duplicates(docs.unionByName(docs.where("doc_id = 3")).unionByName(nameless))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 2), (False, 3), (True, 0)]


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(8, 16))
    close = np.repeat(base, 30, axis=0)
    close = close + rng.normal(size=close.shape) * np.linalg.norm(close, axis=1, keepdims=True) * 0.055
    rows = [list(map(float, v)) for v in np.concatenate([rng.normal(size=(400, 16)), close, base, base])]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, kept string")
    found = by_id(near_vectors.near_vectors(table), "vec_id")
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    counted = sum(found[i].n_links for i in range(len(rows)))
    assert 0.98 * linked.sum() <= counted <= linked.sum()
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert all(found[len(rows) + k].n_links == 0 and found[len(rows) + k].kept for k in range(len(odd)))


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    signs = "aab é’ΣσİßŁ'sre<|endoftext|>　 漢字🙂 \n\t0129,.!$thing\x1c"
    texts = [None, "", "I'll x<|endoftext|>y", "ab" * 3000] + ["".join(rng.choices(signs, k=40)) for _ in range(300)]
    found = by_id(tokens.count_tokens(make_docs(spark, texts), file, limit=20))
    library = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 20)


def test_likelihoods_have_the_stated_base_and_learn_contexts(spark):
    rng = random.Random(1)
    texts = [None, "", "never seen before"]
    texts += [" ".join(rng.choice(["new york", "old town", "a", "b"]) for _ in range(60)) for _ in range(150)]
    docs = make_docs(spark, texts)
    found = by_id(suffix_tree.train_and_score(docs, F.col("doc_id") % 5 == 2))
    split = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = Counter(w for i, words in enumerate(split) if i % 5 != 2 for w in words)
    total = sum(seen.values())
    for i, words in enumerate(split):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert r.base_score == pytest.approx(base)
    held = [r for i, r in found.items() if i % 5 == 2 and i > 2]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)  # log-probabilities are negative


def test_benchmark_overlap_matches_windows(spark):
    items = [(1, prose(50, 40, 30)), (2, prose(51, 14, 30)), (3, "short item here"), (4, None), (5, "!"), (1, prose(50, 40, 30))]
    texts = [None, "", prose(50, 40, 30), "x SHORT item, here y short item", prose(7, 300, 30), "q " * 900 + prose(50, 15, 30)]
    texts += [" ".join(prose(50, 40, 30).split()[k : k + 12 + k % 3]) + " zz" for k in range(20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = overlap.words_of((text or "").encode())
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    whole = by_id(overlap.benchmark_overlap(make_docs(spark, texts), bench, ["doc_id"]))
    for i, text in enumerate(texts):
        words, hit, named = overlap.words_of((text or "").encode()), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named |= windows[tuple(words[k : k + n])]
        r = whole[i]
        assert (r.n_words, set(r["items"])) == (len(words), named)
        assert {w for s in r.spans for w in range(s.begin, s.end)} == hit


def test_decontaminated_documents_keep_their_columns(spark):
    bench = spark.createDataFrame([(1, prose(50, 20))], "item_id long, text string")
    docs = make_docs(spark, [prose(50, 20), None, prose(1, 600) + " " + prose(50, 20) + " tail."])
    kept = overlap.decontaminate(docs, bench)
    assert kept.columns == docs.columns and sorted(by_id(kept)) == [1, 2]
    cut = by_id(overlap.decontaminate(docs, bench, longest=15))[2].text
    assert cut == prose(1, 600) + "  tail."


def test_archives_return_every_capture(spark, scratch_dir):
    html = ["<p>é</p>", "<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\n\r\nb", "x" * 300_000, "<p>é</p>"]
    pages = spark.createDataFrame(
        [(i, None if i == 3 else f"http://h.test/{i}\n", h, "z") for i, h in enumerate(html)],
        "page_id long, url string, html string, digest string",
    )
    web_archive.write_captures(pages, os.path.join(scratch_dir, "warc"))
    found = by_id(web_archive.captures(spark, os.path.join(scratch_dir, "warc"), payloads=True), "capture_id")
    first = {}
    for i, text in enumerate(html):
        raw, r = (text or "").encode(), found[str(i)]
        earlier = first.setdefault(raw, i)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (r.payload_bytes, r.type) == (len(raw), "response" if earlier == i else "revisit")
        assert bytes(r.payload) == raw if earlier == i else r.first_capture == str(earlier)
        assert r.metadata.text == f"payload-bytes: {len(raw)}\r\n" and r.request.text == ""


def test_abusive_words_are_learned_from_labels(spark):
    """Invented words of abuse in an invented language, each text with another ending."""
    plain = ["sal", "mor", "tin", "vek", "lun", "par", "dos", "rim", "gol", "hes"]
    rows, labels = [], []
    for i in range(120):
        words = [plain[(i * 7 + k * k) % 10] + plain[(i + k) % 10] for k in range(40)]
        if i % 4 == 0:
            words[i % 40] = f"Grobnak{plain[i % 10]}"
            words[(i + 9) % 40] = f"(grobnil{plain[i % 7]})"
        rows.append((i, " ".join(words)))
        if i < 80:
            labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (None, None), (500, None), (501, "")], "doc_id long, text string")
    table = spark.createDataFrame([*labels, (None, 1), (3, None), (500, 1), (999, 0)], "doc_id long, toxic int")
    abuse = quality.learn_abusive_words(docs, table)
    assert set(abuse.weights) == {"grobn*"}
    assert all(abuse.found_in(text.encode()) == (i % 4 == 0) for i, text in rows)
    unlabelled = quality.learn_abusive_words(docs, table.where("false"))
    assert not unlabelled.weights and unlabelled.found_in(b"You idiot.") and not unlabelled.found_in(b"")


def test_abuse_is_found_by_stretches_of_long_texts():
    """Made-up abuse: a passage in a long text counts, single harsh words far apart in one do not."""
    learned = quality.AbusiveWords({"grobn*": 5.0}, 0.1)
    passage = " grobnak w1 grobnil w2 grobnus w3 "
    assert learned.found_in((prose(1, 3000) + passage + prose(2, 3000)).encode())
    for abuse in (learned, quality.AbusiveWords()):
        assert abuse.found_in((prose(3, 3000) + " you stupid, worthless idiot " + prose(4, 3000)).encode())
        assert not abuse.found_in(" ".join(f"{prose(k, 200)} the trash" for k in range(9)).encode())
    assert not learned.found_in(" ".join(f"{prose(k, 200)} grobnak" for k in range(9)).encode())


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9)))
    line = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    good = ["\n".join(line(12) for _ in range(6)) for _ in range(120)] + [line(3)] * 3
    bad = [" ".join(w + "%%%" for w in line(40).split()) for _ in range(12)]
    bad += [line(60).upper() for _ in range(12)] + [line(50).replace(" ", " | ") for _ in range(12)]
    bad += [f"{line(40)} you are a stupid moron"] * 3
    docs = make_docs(spark, good + bad + [None, ""])
    found = by_id(quality.judge_quality(docs, quality.fit_quality(docs), ["doc_id"]))
    accepted = [found[i].accepted for i in range(len(found))]
    assert all(accepted[: len(good)]) and not any(accepted[len(good) :])


def test_rare_faults_are_rejected(spark, monkeypatch):
    """One text with each fault among thousands of clean ones, far fewer than a uniform sample would show."""
    monkeypatch.setattr(quality, "SAMPLE", 300)
    bad = [prose(1, 60) + " you stupid moron, you idiot", prose(2, 60).replace(" ", " | "), prose(3, 60).replace(" ", "%%% ")]
    docs = make_docs(spark, bad + [prose(k, 60) for k in range(10, 4010)] + [prose(5, 60)] * 2000)
    model = quality.fit_quality(docs)
    found = by_id(quality.judge_quality(docs, model, ["doc_id"]))
    assert [found[i].accepted for i in range(3)] == [False] * 3 and found[0].weak_votes == ["abuse"]
    assert all(found[i].accepted for i in range(3, len(found)))


def test_languages_are_told_apart_and_strangers_rejected(spark):
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["ble", "ing", "sh", "ou"]}
    rng = random.Random(4)
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 30), lang, 1.0) for i, lang in enumerate(["xx", "yy"] * 60)]
    rows += [(900, "съешь же ещё этих мягких булок " * 9, None, 1.0), (901, None, "xx", 1.0), (902, "12 !", "yy", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language.fit_languages(docs.where("doc_id % 3 <> 0"))
    found = by_id(language.identify_languages(docs, model, docs.columns))
    assert all(found[i].lang_pred == lang and found[i].accepted for i, _, lang, _ in rows[:120])
    assert not any(found[i].accepted for i in (900, 901, 902))
    assert [found[i].lang_pred for i in (901, 902)] == ["und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.in_known_languages(docs).columns == docs.columns


def test_urls_follow_the_longest_rule_then_their_template(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "a.test/shop/x"), ("allow", "a.test/shop/xy")]
    urls = {
        "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://WWW.Example.org/en?q=/es/": ("www.example.org", "/en", "org/", "allow"),
        "http://badexample.org": ("badexample.org", "", None, "allow"),
        "https://a.test/shop/xyz#f": ("a.test", "/shop/xyz", "a.test/shop/xy", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    many = [f"http://b.test/ads/{k}" for k in range(40)]
    rules.append(("block", "b.test/ads/1"))
    rows = [(i, u, "h") for i, u in enumerate([*urls, *many, "http://b.test/news/a"])]
    found = by_id(url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules), "page_id")
    for i, want in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == want
    ads = [found[len(urls) + k] for k in range(40)]
    assert {r.template for r in ads} == {"/ads/*"}
    assert all(r.verdict == "block" for r in ads) and found[len(rows) - 1].verdict == "allow"


def test_a_blocked_branch_does_not_block_the_rest_of_a_large_host(spark):
    urls = [f"http://big.test/{part}/{k}" for part in ("de", "en", "es") for k in range(60)] + ["http://big.test/de"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_filter.judge_urls(pages, [("block", "big.test/de/1"), ("block", "big.test/de/2"), ("block", "big.test/de/3")]), "page_id")
    assert [found[k].verdict for k in range(len(urls))] == ["block"] * 60 + ["allow"] * 121


def test_raking_meets_the_targets(spark):
    cells = np.random.default_rng(1).random((4, 3, 2)) + 0.1
    goals = [np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.5, 0.25, 0.25]), np.array([0.7, 0.3])]
    fitted = mixing.rake(cells, goals)
    for axis, goal in enumerate(goals):
        assert fitted.sum(axis=tuple(a for a in range(3) if a != axis)) == pytest.approx(goal, abs=1e-6)
    docs = make_docs(spark, [None, ""] + [prose(k, 20) for k in range(2000)])
    shares = {"source": {"s0": 0.6, "s1": 0.3, "s2": 0.1}}
    found = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, shares)
    taken = {r[0]: r[1] for r in found.where("sampled").groupBy("source").sum("tokens").collect()}
    assert [taken[s] / sum(taken.values()) for s in ("s0", "s1", "s2")] == pytest.approx([0.6, 0.3, 0.1], abs=0.05)


def test_a_tiny_source_does_not_shrink_the_corpus(spark):
    rows = [(k, prose(k, 50), "en", f"s{k % 20}") for k in range(2000)] + [(2000, "w1 w2", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = [r.doc_id for r in corpus_pipeline.mixed(spark, docs, "").select("doc_id").collect()]
    assert 2000 in kept and len(kept) == pytest.approx(0.8 * 2000, rel=0.05)


@pytest.mark.parametrize("budget", [None, 0.6])
def test_every_source_has_its_own_target(spark, monkeypatch, budget):
    """Three large sources and 120 equally small ones, fitted in memory and by Spark."""
    sources = [f"big{k % 3}" for k in range(600)] + [f"small{k}" for k in range(120)]
    rows = [(k, "a b c d e", "xy"[k % 2], s) for k, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = []
    for few in (1000, 0):
        monkeypatch.setattr(mixing, "FEW_CELLS", few)
        mixed = mixing.mix(docs, {"source": F.col("source")}, flatten=["source"], budget=budget)
        found.append([r.rate for r in mixed.orderBy("doc_id").collect()])
    assert found[0] == pytest.approx(found[1], rel=1e-4)
    # 200 documents against one, flattened: the root of 200 times as much is kept.
    big = 200**-0.5 if budget is None else (0.6 * 720 - 120) / 600
    assert found[0] == pytest.approx([big] * 600 + [1.0] * 120, rel=1e-4)
    both = {"source": F.col("source"), "lang": F.col("lang")}
    monkeypatch.setattr(mixing, "FEW_CELLS", 1000)
    near = by_id(mixing.mix(docs, both, {"lang": {"x": 0.7, "y": 0.3}}, budget=budget))
    monkeypatch.setattr(mixing, "FEW_CELLS", 0)
    far = by_id(mixing.mix(docs, both, {"lang": {"x": 0.7, "y": 0.3}}, budget=budget))
    assert [near[k].rate for k in range(720)] == pytest.approx([far[k].rate for k in range(720)], abs=1e-3)


def test_empty_tables_give_empty_results(spark, scratch_dir):
    docs = make_docs(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_captures(pages, os.path.join(scratch_dir, "warc"))
    results = [
        near_documents.near_duplicates(docs),
        near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        suffix_tree.train_and_score(docs, F.lit(False)),
        overlap.decontaminate(docs, bench),
        quality.of_good_quality(docs),
        language.in_known_languages(docs),
        url_filter.judge_urls(pages, [("allow", "org/")]),
        mixing.mix(docs, {"source": F.col("source")}),
        web_archive.captures(spark, os.path.join(scratch_dir, "warc")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_words_that_resemble_abuse_are_clean(spark):
    """Labelled made-up texts teach insults; words that only begin like them stay clean."""
    insults = ["pathetic", "worthless", "loser", "idiot"]
    texts = [f"{prose(k, 30)} {' '.join(random.Random(k).choices([*insults, 'bläffa', 'bläffig', 'bläffte', 'bläffheit'], k=6))}" for k in range(60)]
    texts += [prose(100 + k, 40) for k in range(200)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(len(texts))], "doc_id long, toxic long")
    abuse = quality.learn_abusive_words(make_docs(spark, texts), labels)
    assert all(abuse.found_in(t.encode()) for t in texts[:60]) and not any(abuse.found_in(t.encode()) for t in texts[60:])
    clean = ["Follow the path to the lake.", "It is worth it, so do not lose the idiom.", "A path is worth more than what we lose by an idiom. " * 500]
    assert not any(abuse.found_in(t.encode()) for t in clean)
    assert abuse.found_in("Was für ein bläffender bläffling".encode())
