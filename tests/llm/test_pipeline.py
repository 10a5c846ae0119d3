"""Rows with repeated or missing ids in the stages that compare documents; texts are made up for the test."""

from __future__ import annotations

from corpus_pipeline import STAGES, drop_contaminated, drop_similar
from shredlake.workspace import new_folder


def text(start: int) -> str:
    return " ".join(f"word{k}" for k in range(start, start + 40))


def test_copies_are_dropped_whatever_their_ids(spark):
    rows = [(7, text(0)), (3, text(0)), (3, text(0)), (None, text(0)), (None, text(100)), (None, text(100)), (5, text(200)), (5, text(300)), (None, text(400)), (8, None)]
    kept = drop_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, text(0)), (None, text(100)), (5, text(200)), (5, text(300)), (None, text(400)), (8, None)], key=str)


def test_passages_are_found_whatever_the_ids(spark):
    folder = new_folder(spark, "tables")
    spark.createDataFrame([(1, text(0)), (2, text(100))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, text(0)), (1, text(0)), (1, text(100)), (1, text(200)), (None, text(300))]
    kept = drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text(200)), (None, text(300))], key=str)


def test_columns_named_as_the_stages_name_theirs_pass_unchanged(spark):
    folder = new_folder(spark, "tables")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text(900))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    names = ["toxic", "grade", "severity", "score", "lang_pred", "row_key", "component_id", "others"]
    rows = [(k, text(100 * k), "en", *(f"{n} {k}" for n in names)) for k in range(5)]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "lang string", *(f"{n} string" for n in names)]))
    for docs, wanted in ((table, rows), (table.limit(0), [])):
        for _, stage in STAGES[:-1]:
            docs = stage(spark, docs, folder)
        assert docs.columns == table.columns
        assert sorted(map(tuple, docs.collect())) == wanted
