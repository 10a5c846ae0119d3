"""Loads of a few hand-made customer documents, row by row; all persons and numbers are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shredlake.plans import account_jobs as A
from shredlake.plans import audit_jobs as U
from shredlake.workspace import new_folder

START = "shared start " * 66  # 858 characters, so two notes with it are one to the load


def document(first, notes=(), addresses=(), cards=(), emails=(), phones=()):
    return json.dumps(
        {
            "Full Name": f"{first} Doe",
            "Name": {"Title": "Dr", "First Name": first, "Last Name": "Doe"},
            "Notes": [{"Text": t} for t in notes],
            "Addresses": [{"type": kind, "Full Address": at, "County": "Kent", "Dates": {"Moved In": d}} for kind, at, d in addresses],
            "Cards": [{"CardNumber": n, "ValidFrom": "2020-01-01", "ValidTo": to, "CVC": "07"} for n, to in cards],
            "EmailAddresses": [{"EmailAddress": e, "StartDate": d} for e, d in emails],
            "Phones": [{"TypeOfPhone": kind, "DiallingNumber": n, "Dates": [{"From": d} for d in days]} for kind, n, days in phones],
        }
    )


# Three deliveries of one account in three weeks, then two walk-in customers and one without an account.
DOCUMENTS = [
    ("ACC-1", 1, document("Ann", ["hello", "hello "], [("Home", "1 High St", "2020-01-01")], [("4-1", "2030-01-01")], [("a@x", "2020-01-01"), ("A@X ", "2021-01-01")], [("Mobile", "555", ["2020-01-01", "2021-01-01"]), (None, "556", ["2020-01-01"])])),
    ("ACC-1", 2, document("Anna", ["Hello", START + "one"], [("Work", "1 HIGH ST ", "2022-01-01"), ("Home", "2 Low Rd", "2023-01-01")], [("4-1", "2031-01-01"), ("4-2", "2031-01-01")], [("a@x", "2022-01-01")], [("Mobile", "555", ["2022-01-01"]), ("Mobile", "556", ["2022-01-01"])])),
    ("ACC-1", 3, document("Anna", [START + "two"], [("Home", "2 Low Rd", "2024-01-01")], [], [("b@x", "2024-01-01")], [("Mobile", None, ["2024-01-01"])])),
    (A.WALK_IN, 3, document("Bob", ["hello", "private"], [("Home", "1 High St", "2020-01-01"), ("Home", "9 Far Ln", "2020-01-01")])),
    (A.WALK_IN, 3, document("Cy")),
    (None, 3, document("Di", [], [("home ", "9 far ln", "2021-01-01")])),
]


@pytest.fixture(scope="module")
def folder(spark):
    rows = [(k, batch, f"week-{batch}", k, account, dt.datetime(2026, 1, 5), text) for k, (account, batch, text) in enumerate(DOCUMENTS)]
    path = new_folder(spark, "made-documents")
    table = spark.createDataFrame([*rows, rows[0]], "doc_row_id long, batch_no int, file_name string, position int, account_ref string, sent_at timestamp_ntz, doc string")
    table.write.parquet(f"{path}/customer_docs.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: [(x is not None, x) for x in r])


def test_one_lasting_person_per_account(spark, folder):
    # Of Ann's 9 items in later weeks, only those under new keys count; the note with a stored start isn't linked.
    assert rows(A.load_by_account(spark, folder), "*") == [
        (0, "ACC-1", "Dr Ann Doe", 3, 2, 2, 2, 3, 4),
        (3, A.WALK_IN, "Dr Bob Doe", 1, 2, 2, 0, 0, 0),
        (4, A.WALK_IN, "Dr Cy Doe", 1, 0, 0, 0, 0, 0),
        (5, None, "Dr Di Doe", 1, 0, 1, 0, 0, 0),
    ]


def test_erasing_an_account_keeps_what_others_share(spark, folder):
    erased = {r["table_name"]: (r["rows_before"], r["rows_erased"], r["rows_left"]) for r in A.erase_account(spark, folder).collect()}
    assert erased == {
        "Person": (6, 2, 4), "Note": (3, 1, 2), "NotePerson": (5, 2, 3), "AddressType": (2, 0, 2), "Address": (3, 0, 3),
        "Abode": (7, 2, 5), "CreditCard": (3, 0, 3), "EmailAddress": (4, 0, 4), "PhoneType": (1, 0, 1), "Phone": (5, 0, 5),
    }
    assert all(r["rows_erased"] == 0 for r in A.erase_account(spark, folder, "ACC-unknown").collect())


def test_note_links_name_the_batches_that_wrote_them(spark, folder):
    # Loaded week by week, so the first week's spelling of the note is stored and numbered first.
    assert rows(U.note_link_history(spark, folder), "*") == [(0, 1, 1, 1), (1, 1, 2, 1), (1, 2, 2, 2), (3, 1, 3, 1), (3, 3, 3, 3)]
