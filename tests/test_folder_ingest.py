"""Collection files taken from a folder run after run; all content is made up for the test."""

from __future__ import annotations

import json
from shredlake.plans.store import GrowingTables
from shredlake.workspace import new_folder


def person(first, note):
    return {"Full Name": first, "Name": {"First Name": first, "Last Name": "Doe"}, "Notes": [{"Text": note}]}


def test_growing_tables_stay_in_few_folders(spark):
    tables = GrowingTables(spark, new_folder(spark, "test-growing"), {"t": "k long"}, most_parts=3)
    assert tables.read() is None
    for run in range(8):
        record = tables.append({"t": spark.range(run, run + 1).toDF("k")}, name=run)
        assert len(record["parts"]) <= 3
    assert tables.record() == record and record["run"] == 8 and record["name"] == 7
    assert sorted(r["k"] for r in tables.read()["t"].collect()) == list(range(8))
