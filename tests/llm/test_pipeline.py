"""The corpus pipeline from end to end, on made-up documents with odd rows."""

import os
import random

import pytest

import corpus_pipeline
from nocturne.llm import exact_dedup, mixing, quality_rules, simhash
from nocturne.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["".join(random.Random(i).choices("abcdefghijklm", k=3 + i % 7)) for i in range(3000)]


def _prose(seed, words=120):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def _run(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    return corpus_pipeline.run(spark, str(tmp_path)).collect()


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, tmp_path):
    clean = [(i, _prose(i), "en", "a", 1) for i in range(60)]
    near = _prose(3, 400)
    rows = clean + [
        (100, None, "en", "a", 1), (101, "", None, None, None), (102, " \n ", "en", "a", 1), (103, "too short", "en", "a", 1),
        (104, clean[5][1].replace(" ", "  "), "en", "a", 1), (None, clean[6][1], "en", "a", 1), (None, _prose(200), None, None, None),
        (105, near, "en", "a", 1), (106, near + " end", "en", "a", 1), *[(107, _prose(201), "en", "a", 1)] * 3]
    before = set(os.listdir(os.path.join(shared_dir(spark), "runs"))) if os.path.isdir(shared_dir(spark) + "/runs") else set()
    got = _run(spark, tmp_path, rows)
    # Of equal texts the longest stays, here 104, or else the smallest id, a missing one before all others.
    want = {i for i in range(60) if i not in (5, 6)} | {104, 105, 107}
    ids = [r.doc_id for r in got]
    assert set(ids) - {None} <= want
    # The mix may leave out a document or two of a source at the cut and repeat others.
    assert len(want - set(ids)) <= 2
    new = set(os.listdir(os.path.join(shared_dir(spark), "runs"))) - before
    assert len(new) == len(corpus_pipeline.STAGES), "only the stages' results stay"


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 3])
def test_pipeline_without_usable_documents(spark, tmp_path, rows):
    assert _run(spark, tmp_path, rows) == []


@pytest.mark.parametrize("stage", [quality_rules.drop_low_quality, exact_dedup.drop_exact_duplicates,
                                   simhash.drop_near_duplicates, mixing.mixed_documents])
def test_stages_leave_columns_with_clashing_names_alone(spark, tmp_path, stage):
    names = ["_row", "_kept", "_copy", "_copies", "_taken", "doc", "key", "copies"]
    rows = [(i, _prose(i), "en", "a", 1, *range(i, i + len(names))) for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} long" for n in names))
    docs.write.parquet(str(tmp_path / "docs"))
    for given, from_files in ((docs, False), (docs, True), (spark.read.parquet(str(tmp_path / "docs")), True)):
        assert sorted(tuple(r) for r in stage(given, from_files=from_files).collect()) == rows
