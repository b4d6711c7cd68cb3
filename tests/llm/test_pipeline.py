"""The corpus pipeline and its stages on small made-up documents, with columns named like results."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from innkeep.session import shared_dir

EN = "the ferry left the harbour in the morning and the people on the pier were waving to it with their hats"
DE = "die Fähre hat am Morgen den Hafen verlassen und die Leute auf dem Steg haben ihr mit den Hüten gewinkt"
SHARED = " ".join(f"shared{i}" for i in range(60))
ITEM = "which of these old lighthouses was built before the great storm and never rebuilt after it"


def words(i: int, n: int = 40) -> str:
    return " ".join(f"own{i}x{k}" for k in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with the two tables that the pipeline reads."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, f"{EN if i % 2 else DE} {words(i)}", "en" if i % 2 else "de") for i in range(60)]
    rows += [(100, rows[3][1] + " end", "en"), (101, rows[3][1], "en"), (101, rows[3][1], "en"),
             (102, f"{EN} {SHARED} {words(102)}", "en"), (103, f"{EN} {words(103)} {SHARED}", "en"),
             (104, f"{EN} {ITEM} {words(104)}", "en"), (105, None, "en"), (106, "", None), (107, "12 34 !!", "en")]
    columns = "doc_id long, text string, lang string, lang_pred string, N_Words string, items int, spans int, n_removed int"
    spark.createDataFrame([(*row, "kept", "kept", 1, 2, 3) for row in rows], columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_keeps_columns_and_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = [{105, 106, 107}, {100, 101}, set(), {104}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, gone, strict=False):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        rows = found.collect()
        assert {(r.lang_pred, r.N_Words, r["items"], r.spans, r.n_removed) for r in rows} == {("kept", "kept", 1, 2, 3)}
        assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in rows} == ids, name
        if name == "repeated passages":
            texts = {r.doc_id: r.text for r in rows}
            assert SHARED in texts[102] and "shared" not in texts[103] and words(103) in texts[103]
        docs = spark.createDataFrame(rows, docs.schema)


def test_stages_take_empty_tables(spark, folder):
    empty = spark.createDataFrame([], spark.read.parquet(f"{folder}/documents.parquet").schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {*range(60), 102, 103}
    left = f"{shared_dir(spark).removeprefix('file:')}/innkeep/near-duplicates"
    assert os.listdir(left) == []  # each stage's result goes once the next one is written
