"""The manifest against trees built in one piece."""

import hashlib
import random

import pytest

from nocturne.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, tree int, pos string"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, text):
    fields = (row[0], row[3], row[2], row[4], text)
    return _hash("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _root(nodes, path=None):
    """The root, with ``path`` (a place in the row) also all siblings on its way."""
    siblings = ""
    while len(nodes) > 1:
        if path is not None:
            first = path - path % 3
            siblings += "".join(nodes[first:path] + nodes[path + 1:first + 3])
            path //= 3
        nodes = [_hash("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest(spark, monkeypatch, levels):
    # Small blocks make the trees pass through several rounds.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    dice = random.Random(2)
    sources = [None, "", "a", "é", "hot", *["hot"] * 5, "z"]
    rows = [(i * 7 - 50, dice.choice([None, "", "some\ntext 🙂", "other"]), dice.choice([None, "en"]), dice.choice(sources),
             dice.choice([None, 5])) for i in range(130)]
    rows = [(*r, dice.choice([r[1], "forged"]), 1, "x") for r in rows] + [(9999, "alone", "en", "single", 5, "alone", 1, "x")]
    shuffled = dice.sample(rows, len(rows))
    got = {r.doc_id: r for r in manifest.verify_received(spark.createDataFrame(shuffled, SCHEMA)).collect()}
    assert len(got) == len(rows)

    names = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [[r for r in rows if r[3] == name] for name in names]
    subroots = [_root([_leaf(r, r[1]) for r in tree])[0] for tree in trees]
    root = _root(subroots)[0]
    for k, tree in enumerate(trees):
        leaves = [_leaf(r, r[1]) for r in tree]
        for i, r in enumerate(tree):
            own = got[r[0]]
            siblings = _root(leaves, i)[1] + _root(subroots, k)[1]
            assert (own.leaf, own.subroot, own.root, own.proof_sha256) == (leaves[i], subroots[k], root, _hash(siblings))
            forged = leaves[:i] + [_leaf(r, r[5])] + leaves[i + 1:]
            changed = subroots[:k] + [_root(forged)[0]] + subroots[k + 1:]
            assert own.folded_root == _root(changed)[0]
            assert own.verified == (r[1] == r[5])


def test_repeated_rows_and_missing_keys_are_leaves_of_their_own(spark):
    rows = [(None, "t", "en", None, 1, "t", 1, "x")] * 30 + [(4, "u", "en", None, 1, "u", 1, "x")] * 3
    got = manifest.verify_received(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 33 and all(r.verified for r in got)


def test_empty_table(spark):
    assert manifest.verify_received(spark.createDataFrame([], SCHEMA)).count() == 0
