"""Exact, near and passage deduplication against brute-force versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from nocturne.llm import exact_dedup, repeats, simhash
from nocturne.llm.components import connected_components


def _texts(seed, n=60):
    """Made-up prose with copies, edited copies and shared passages."""
    dice = random.Random(seed)
    words = ["".join(dice.choices("abcdefgh", k=dice.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(dice.choices(words, k=dice.randint(1, 160))) for _ in range(n)]
    passage = " ".join(dice.choices(words, k=70))
    for i in range(0, n, 4):
        copy = texts[dice.randrange(n)].split()
        copy[dice.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
        texts.append(texts[i] + " " + passage + " " + texts[i][:50])
    return texts + texts[:7]


def test_exact_duplicates(make_docs, odd_texts):
    texts = odd_texts + _texts(1) + ["o n e", "\none\n"]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    for norm, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(ids), i == keep)
            assert got[i].text_sha256 == hashlib.sha256(norm.encode()).hexdigest()


def test_slices_of_a_hot_group_are_joined_up(make_docs):
    texts = ["same text"] * 200 + ["same  text"] * 150 + ["same text "] * 3 + ["same texts", None] * 70
    got = exact_dedup.exact_duplicates(make_docs(texts)).collect()
    found = {(r.keep_id, r.group_size, r.text_sha256) for r in got}
    assert found == {(200, 353, hashlib.sha256(b"sametext").hexdigest()), (353, 70, hashlib.sha256(b"sametexts").hexdigest()),
                     (354, 70, hashlib.sha256(b"").hexdigest())}
    assert sorted(r.doc_id for r in got if r.kept) == [200, 353, 354]


def test_exact_dedup_splits_a_hot_group_and_keeps_columns(make_docs):
    docs = make_docs(["same text"] * 300 + ["other"])
    got = exact_dedup.drop_exact_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [0, 300]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_row_of_a_group_stays_with_missing_and_repeated_ids(make_docs, drop):
    texts = ["first of all the texts", "the second is another one", "and a third with other words"]
    ids = [[5, 5, 5], [None, None], [9, 9, 8, 8]]
    docs = make_docs([(i, t, "en", "a") for t, own in zip(texts, ids, strict=True) for i in own])
    got = drop(docs)
    assert got.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in got.collect()) == sorted(zip(texts, [5, None, 8], strict=True))


def _fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(make_docs, odd_texts):
    texts = odd_texts + _texts(2)
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in group[:]:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    got = {r.doc_id: r for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    """Many variants of one fingerprint, and others, against all pairs."""
    monkeypatch.setattr(simhash, "FULL", 20)
    dice = random.Random(6)
    centre = dice.getrandbits(64)
    prints = {centre} | {dice.getrandbits(64) for _ in range(30)}
    while len(prints) < 400:
        prints.add(dice.choice([centre, *prints]) ^ sum(1 << b for b in dice.sample(range(64), dice.randint(1, 4))))
    prints = np.array(sorted(prints), np.uint64)
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    for _ in range(len(prints)):
        group = np.array([group[row].min() for row in near])
    roots = [got.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len(set(zip(group.tolist(), roots, strict=True))) == len(set(roots)) == len(set(group.tolist()))


def test_tree_groups_match_all_pairs():
    dice = np.random.default_rng(3)
    base = dice.integers(0, 2**63, 8, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << dice.integers(0, 64, dice.integers(0, 6)).astype(np.uint64),
                                   initial=np.uint64(0)) for _ in range(300)]
    prints = np.unique(base[dice.integers(0, 8, 300)] ^ np.array(flips, np.uint64))
    want = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    for _ in range(len(prints)):
        want = np.array([want[row].min() for row in near])
    assert (simhash.tree_groups(prints, 3) == want).all()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (201, 200), (200, 201)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {201: 200}


def _removed(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        inside = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                inside[i:i + length] = b"\1" * length
        out.append((len(t), [m.span() for m in re.finditer(b"\1+", inside)],
                    bytes(c for c, cut in zip(t, inside) if not cut)))
    return out


def test_repeated_spans(make_docs, odd_texts, monkeypatch):
    texts = odd_texts + _texts(3) + ["é" * 150, "ab" * 99 + "a", "q" * 199, "z" * 201]
    want = _removed(texts)
    got = {r.doc_id: r for r in repeats.repeated_spans(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    for i, (size, spans, kept) in enumerate(want):
        assert (got[i].n_bytes, [tuple(s) for s in got[i].spans], bytes(got[i].kept)) == (size, spans, kept)


def test_texts_longer_than_a_piece_are_cut_without_a_gap():
    data = np.random.default_rng(1).integers(97, 123, 600_000, dtype=np.uint8)
    seen = np.zeros(len(data), int)
    for start, runs, _ in repeats._runs(data, np.array([0, len(data)])):
        for a, b in zip(runs.first, runs.last):
            seen[start + a:start + b + 1] += 1
    assert (seen[:len(data) - repeats.LENGTH + 1] == 1).all() and not seen[len(data) - repeats.LENGTH + 1:].any()


def test_empty_tables(make_docs):
    empty = make_docs([])
    for operator in (exact_dedup.exact_duplicates, simhash.near_duplicates, repeats.repeated_spans):
        assert operator(empty).count() == 0
