"""Mixing, tokenising, scoring and filtering against libraries, brute force and held-out labels."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from nocturne.llm import classifier, mixing, pieces, quality_rules, token_counts, url_filter

SENTENCES = ["word%d" % i for i in range(500)]


def _prose(seed, words):
    return " ".join(random.Random(seed).choices(SENTENCES, k=words))


def test_mix_meets_its_targets(make_docs):
    counts = {"a": 400, "b": 40, "c": 200, None: 90}
    rows = [(i, _prose(i, 5 + i % 11 + 300 * (i % 50 == 7)), "en", s)
            for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    got = {r.doc_id: r for r in mixing.mix_sources(make_docs(rows)).collect()}
    own, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, text, _, source in rows:
        size = len(text.split())
        own[source] += size
        longest[source] = max(longest[source], size)
        taken[source] += got[i].taken
        assert got[i].size == size and got[i].taken in (0, size, 2 * size, 3 * size)
    # Weights 1, 2, 3 and again 1 for the null source; b stops at three times its size.
    cap = 3 * own["b"]
    rest = (sum(own.values()) - cap) / (1 + 3 + 1)
    want = {"a": rest, "b": cap, "c": 3 * rest, None: rest}
    assert want["c"] <= 3 * own["c"]
    for i, *_, source in rows:
        assert (got[i].source_size, got[i].target) == (own[source], pytest.approx(want[source]))
    for s in counts:
        assert abs(taken[s] - want[s]) <= 0.6 * longest[s]


def test_every_document_without_words_is_taken_once(make_docs):
    rows = [(i, "one two" if i % 3 else None, "en", "ab"[i % 2]) for i in range(60)]
    got = mixing.mix_sources(make_docs(rows)).where("size = 0").collect()
    assert [r.copies for r in got] == [1] * 20


def test_mixed_documents_repeat_whole_rows(make_docs):
    docs = make_docs([(i, _prose(i, 9), "en", "ab"[i % 2]) for i in range(40)] + [(None, None, None, None)])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    want = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want


def test_rows_with_missing_or_repeated_ids_are_mixed_one_by_one(make_docs):
    docs = make_docs([(i if i > 30 else None if i % 2 else 7, _prose(i, 9), "en", "a") for i in range(60)])
    mixed = mixing.mixed_documents(docs)
    assert mixing.mix_sources(docs).count() == 60
    # A single source is taken whole, each text once.
    assert sorted(r.text for r in mixed.collect()) == sorted(_prose(i, 9) for i in range(60))


def test_pieces_equal_the_library(make_docs, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in pieces.encode_pieces(make_docs(odd_texts), path).collect()}
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "") + [library.eos_id()]
        assert (got[i].ids, got[i].decoded) == (ids, library.decode(ids))


def test_token_counts_equal_the_library(make_docs, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    texts = odd_texts + [" <|endoftext|>  <|endoftext|>x", "=" * 500 + "aaaaaaa" * 30]
    got = {r.doc_id: r for r in token_counts.count_tokens(make_docs(texts), path).collect()}
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), text
        assert got[i].n_bytes == len((text or "").encode())


def test_text_counts():
    text = "a b c x\na b c\n\n#1 $ DE\na b c"
    names = dict(zip(quality_rules._COUNTS, quality_rules.count_text(text)))
    assert names == {"n_words": 13, "word_chars": 15, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 9,
                     "n_capital_words": 1, "n_lines": 4}
    assert set(quality_rules.count_text(None)) == {0}


def test_quality_rules_reject_what_stands_out(make_docs, odd_texts):
    clean = [(i, _prose(i, 80), "en", "ab"[i % 2]) for i in range(60)]
    junk = [(100, _prose(1, 80).upper(), "en", "a"), (101, _prose(2, 80).replace(" ", "$$$ "), "en", "b"),
            (102, "too short", "en", "a"), (103, "again and again " * 40, None, None)]
    docs = make_docs(clean + junk + [(200 + i, t, None, "odd") for i, t in enumerate(odd_texts)])
    kept = {r.doc_id for r in quality_rules.drop_low_quality(docs).collect()}
    assert {i for i in kept if i < 200} == set(range(60))
    assert quality_rules.judge_quality(docs).count() == docs.count()


def test_quality_is_judged_by_row_and_not_by_id(make_docs):
    docs = make_docs([(None, _prose(1, 80), "en", "a"), (None, "short", "en", "a"),
                      (1, _prose(2, 80), "en", "a"), (1, "brief", "en", "a")])
    assert {r.text for r in quality_rules.drop_low_quality(docs).collect()} == {_prose(1, 80), _prose(2, 80)}


def _symbols(seed, words=80):
    """A made-up junk text; over a third of its characters are symbols."""
    return _prose(seed, words).replace(" ", "$$$$ ")


@pytest.mark.parametrize("copies", [True, False])
def test_much_junk_does_not_make_junk_normal(make_docs, copies):
    clean = [(i, _prose(i, 80), "en", "abc"[i % 3]) for i in range(900)]
    junk = [(1000 + i, _symbols(0 if copies else i), "en", "a") for i in range(200)]
    lone = [(2000 + i, _symbols(0 if copies else i) if i % 2 else _prose(i, 80), "xx", "a") for i in range(500)]
    kept = {r.doc_id for r in quality_rules.drop_low_quality(make_docs(clean + junk + lone)).collect()}
    assert kept == set(range(900)) | set(range(2000, 2500, 2))


def test_thresholds_do_not_jump_with_the_size_of_a_source(spark):
    def limits(n):
        # Made-up shares: b, c and d vary, "even" has no symbols and "junk" little else.
        rows = [("en", s, i % 100 / 1000) for s in "bcd" for i in range(300)]
        rows += [("en", s, share) for s, share in (("even", 0.0), ("junk", 0.6)) for _ in range(n)]
        texts = spark.createDataFrame([(*r, i, 0.0, 0.0, 0.0) for i, r in enumerate(rows)],
                                      "lang string, source string, symbol_share double, text_hash long, "
                                      "capital_share double, line_repeat_share double, repeat_share double")
        return {r.source: r.max_symbol_share for r in quality_rules.group_thresholds(texts).collect()}

    below, above = limits(199), limits(201)
    assert below == pytest.approx(above, rel=0.02)
    assert below["even"] < below["b"] and below["junk"] < 0.6


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    (None, "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    ("http://WWW.Example.org/es/1?q#x", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://x.org?a=/es/", "x.org", "", None, "allow"),
    ("https://a.com/de", "a.com", "/de", None, "allow"),
    ("https://a.com/de/#/fr/", "a.com", "/de/", "com/de/", "block"),
])
def test_url_rules(url, host, path, rule, verdict):
    assert url_filter.split_url(url) == (host, path)
    found = url_filter.longest_rule(url_filter.build_trie(url_filter.RULES), host, path)
    assert (found and found.host + found.path) == rule
    assert (found.verdict if found else url_filter.DEFAULT) == verdict


def test_classifier_on_held_out_texts(spark, make_docs):
    rows = [(i, _prose(i, 30) if i % 3 else _prose(i, 30).replace(" ", "!! "), "en", "a") for i in range(300)]
    docs = make_docs(rows + [(1000, None, None, None), (1001, "", None, None)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1000, None), (None, 1)],
                                   "doc_id long, quality int")
    scored = classifier.score_texts(docs, classifier.learn_labels(docs, labels, "quality"))
    rows = scored.withColumn("test", classifier.held_out(F.col("doc_id"))).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    test = [r for r in rows if r.test and r.doc_id < 300]
    assert len(test) > 30 and all((r.score >= classifier.THRESHOLD) == (r.doc_id % 3 > 0) for r in test)


def test_without_labels_every_score_is_even(make_docs, spark):
    docs = make_docs(["some text", None])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in classifier.score_texts(docs, classifier.learn_labels(docs, labels, "quality")).collect()} == {0.5}


def test_empty_tables(make_docs):
    empty = make_docs([])
    folder = os.environ["TOKENIZER_DIR"]
    assert mixing.mix_sources(empty).count() == 0
    assert quality_rules.judge_quality(empty).count() == 0
    assert pieces.encode_pieces(empty, os.path.join(folder, pieces.MODEL)).count() == 0
    assert token_counts.count_tokens(empty, os.path.join(folder, token_counts.VOCABULARY)).count() == 0
    assert url_filter.filter_urls(empty, url_filter.RULES, "doc_id", "text").count() == 0


def test_piece_digests_and_forgotten_stretches_equal_the_library(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(pieces, "MEMORY", 5)
    monkeypatch.setattr(pieces, "TOGETHER", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = (odd_texts + ["supercalifragilistic" * 9 + "ly", _prose(1, 40)]) * 3
    with open(path, "rb") as f:
        own = pieces.PieceEncoder(f.read())
    assert list(own.encode(texts)) == library.encode([t or "" for t in texts], add_eos=True)
    got = {r.doc_id: r for r in pieces.encoded_digests(make_docs(texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
