"""The corpus pipeline's stages on rows without ids, with ids that occur again, and on repeated rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from shoppulse.llm.text_arrays import stored

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(words))


def documents(spark, rows: list):
    full = [(key, text, "en", "s", len(text or "")) for key, text in rows]
    return stored(spark.createDataFrame(full, DOCUMENT), "documents")


@pytest.fixture()
def labels(spark, scratch_dir):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_a_verdict_falls_on_its_own_text_only(spark, labels):
    good, other = prose(1), prose(2)
    docs = documents(spark, [(1, good), (1, "too short"), (None, "also short"), (None, other), (None, None)])
    kept = corpus_pipeline.quality(spark, docs, labels).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, good), (None, other)}


def test_one_document_of_each_group_stays(spark, labels):
    base, other = prose(3), prose(4)
    near = base.replace(base.split()[60], "changed")
    rows = [(5, base), (5, base), (6, near), (5, other), (None, base), (None, prose(5)), (7, None), (8, "")]
    kept = corpus_pipeline.near_copies(spark, documents(spark, rows), labels).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted(
        [("None", base), ("5", other), ("None", prose(5)), ("7", ""), ("8", "")]
    )


def test_all_stages_in_a_row(spark, labels):
    rows = [(i, prose(i)) for i in range(20)] + [(3, prose(3)), (None, prose(50)), (21, "bad"), (22, prose(1) + " end")]
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, labels), "stage")
    # Document 22 is left without text, as its only line repeats one of document 1.
    assert {r.doc_id: r.doc_tokens for r in docs.where("doc_id > 19").collect()} == {22: 1}
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == {*range(20), 22, None}


def test_stages_take_an_empty_table(spark, labels):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), labels).count() == 0
