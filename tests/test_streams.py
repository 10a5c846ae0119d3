"""Streams end with the result of the batch job over the same table."""

from __future__ import annotations

from collections import Counter

import pytest
from shredlake.plans import documents as D
from shredlake.plans import word_jobs as WJ
from shredlake.sources.tables import read_table
from shredlake.plans.reports import BATCH_ONE_START
from shredlake.streaming import jobs as SJ

DOCUMENTS = "doc_row_id long, batch_no int, file_name string, position int, doc string"


def _parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")


def _counted(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize(
    "stream, batch",
    [
        (SJ.stream_word_upsert, WJ.upsert_flat_json),
        (SJ.stream_region_upsert, WJ.upsert_nested_json),
    ],
)
def test_stream_equals_batch(spark, odd, stream, batch):
    expected = batch(spark, odd)
    found = _counted(stream(spark, odd), expected.columns)
    assert found and found == _counted(expected, expected.columns)


def test_weekly_arrivals_count_each_document_once(spark, odd):
    documents, late = Counter(), Counter()
    for r in read_table(spark, odd, "customer_docs").select("doc_row_id", "batch_no", "sent_at").distinct().collect():
        week = (r.sent_at.replace(tzinfo=None) - BATCH_ONE_START).days // 7
        documents[week] += 1
        late[week] += r.batch_no > week + 1
    found = {(r.week_start - BATCH_ONE_START).days // 7: (r.documents, r.late_documents) for r in SJ.stream_weekly_arrivals(spark, odd).collect()}
    assert found == {week: (n, late[week]) for week, n in documents.items()}


def test_rejected_documents_are_parsed_once(spark):
    table = spark.createDataFrame([(1, 1, "a", 0, "{}"), (2, 1, "a", 1, "no JSON")], DOCUMENTS)
    typed = D.typed_documents(table)
    found = D.rejected(typed, ["doc_row_id"])
    assert _counted(found, found.columns) == _counted(D.judge(typed), found.columns)
    assert _parses(found) == 1
