"""Parts of customer documents against plain Python's reading of them; all persons are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from shredlake.plans import word_jobs as WJ
from shredlake.workspace import new_folder

NAME = {"First Name": "Ann", "Last Name": "Doe"}
ARRAYS = ["Addresses", "Cards", "EmailAddresses", "Notes", "Phones"]
ACCEPTED = {
    "Full Name": "A name of more than thirty characters",
    "Name": NAME,
    "Addresses": [
        {"type": "Home", "Full Address": "1 High St", "County": "Kent", "Dates": {"Moved In": "2020-01-01"}},
        "no object",
        {"type": "Work", "Full Address": "2 Low Rd", "County": "Kent", "Dates": [{"Moved In": "2021-01-01"}, {"Moved In": "2022-01-01"}]},
        {"type": None, "Full Address": "3 Far Ln"},
    ],
    "Notes": [{"Text": "héllo \"x\""}, None, 7, [1, {"a": []}]],
    "Phones": {"not": "an array"},
    "Cards": [],
}
# Rejected, as its card has no CVC.
REJECTED = {
    "Full Name": "Bob Doe",
    "Name": NAME,
    "Addresses": [{"type": "Home", "Full Address": "1 High St", "County": "Kent", "Dates": [{"Moved In": "2020-01-01"}, {"Moved In": "2021-01-01"}]}],
    "Cards": [{"CardNumber": "1", "ValidFrom": "2020-01-01", "ValidTo": "2030-01-01"}],
    "EmailAddresses": [{"EmailAddress": "b@x", "StartDate": "2020-01-01"}],
    "Notes": [{"Text": "Same"}, {"Text": "same "}, {"Text": None}],
    "Phones": [{"TypeOfPhone": "Mobile", "DiallingNumber": "5", "Dates": [{"From": "2020-01-01"}, {"From": "2021-01-01"}]}, {"DiallingNumber": "6", "Dates": {"From": "2020-01-01"}}],
}


@pytest.fixture(scope="module")
def folder(spark):
    texts = [json.dumps(ACCEPTED), json.dumps(REJECTED), '{"Full Name": "cut o']
    rows = [(10 + k, 1, "week-1", k, None, dt.datetime(2026, 1, 5), text) for k, text in enumerate(texts)]
    path = new_folder(spark, "made-parts")
    schema = "doc_row_id long, batch_no int, file_name string, position int, account_ref string, sent_at timestamp_ntz, doc string"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/customer_docs.parquet")
    return path


def _read(text):
    return None if text is None else json.loads(text)


def test_pivot_comes_out_in_order_of_number(spark):
    numbers = list(range(1, 60))
    random.Random(5).shuffle(numbers)
    path = new_folder(spark, "made-words")
    words = spark.createDataFrame([("North", n, f"n{n}") for n in numbers], "region string, number int, word string")
    words.repartition(7).write.parquet(f"{path}/counting_words.parquet")
    spark.createDataFrame([(2, "North"), (1, "South")], "ordinal int, label string").write.parquet(f"{path}/pivot_labels.parquet")
    assert [tuple(r) for r in WJ.pivot_words_by_region(spark, path).collect()] == [(n, "", f"n{n}") for n in sorted(numbers)]
