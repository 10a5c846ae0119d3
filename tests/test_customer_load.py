"""Whole-collection load: a rerun changes nothing, and near-duplicate notes match brute force."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from shredlake.plans import customer_load as L
from shredlake.workspace import new_folder


def _rows(df, table):
    return sorted((tuple(r) for r in df.select(*L.COLUMNS[table]).collect()), key=repr)


def _shingles(text):
    words = text.lower().split()
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def test_stopped_table_write_stays_invisible(spark):
    from shredlake.plans import store

    tables = {n: spark.createDataFrame([(i, n) for i in range(5)], "id int, name string") for n in ["A", "B", "C"]}
    stopped = new_folder(spark, "test-stopped")
    with pytest.raises(store.LoadStopped):
        store.write_tables(tables, stopped, stop_after=2)
    assert not store.is_committed(spark, stopped)
    done = store.write_tables(tables, new_folder(spark, "test-written"))
    back = store.read_tables(spark, done, ["A", "B", "C"])
    assert {n: df.count() for n, df in back.items()} == {"A": 5, "B": 5, "C": 5}


# Made-up customers: the second collection has one more document than the first.
_FIRST = {
    "Full Name": "Ada Moss", "Name": {"First Name": "Ada", "Last Name": "Moss"},
    "Addresses": [{"type": "home", "Full Address": "1 Elm Road", "County": "Kent", "Dates": {"Moved In": "2020-01-01T00:00:00"}}],
    "Cards": [{"CardNumber": "1111", "ValidFrom": "2020-01-01", "ValidTo": "2024-01-01", "CVC": "7"}],
    "Notes": [{"Text": "Prefers letters", "Date": "2020-01-01"}],
}
_SECOND = {
    "Full Name": "Bo Reed", "Name": {"Title": "Dr", "First Name": "Bo", "Last Name": "Reed"},
    "Addresses": [{"type": "HOME ", "Full Address": "1 ELM ROAD", "County": "Kent", "Dates": [{"Moved In": "2021-01-01T00:00:00"}]},
                  {"type": "work", "Full Address": "2 Oak Lane", "County": "Surrey", "Dates": {"Moved In": "2021-01-01T00:00:00"}}],
    "Cards": [{"CardNumber": "1111", "ValidFrom": "2021-01-01", "ValidTo": "2025-01-01", "CVC": "012"}],
    "Notes": [{"Text": "prefers letters ", "Date": None}, {"Text": "Calls at noon", "Date": None}],
}


def _deliver(spark, folder, documents):
    rows = [(k + 1, k + 1, "in.json", 0, f"ACC-{k}", dt.datetime(2026, 1, 5 + k), json.dumps(d)) for k, d in enumerate(documents)]
    schema = "doc_row_id long, batch_no int, file_name string, position int, account_ref string, sent_at timestamp_ntz, doc string"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/customer_docs.parquet")
