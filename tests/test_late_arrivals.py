"""Late documents are counted alike however the stream is cut, stopped and restarted."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from shredlake.plans.reports import BATCH_ONE_START
from shredlake.streaming.jobs import table_stream
from shredlake.streaming.late_arrivals import count_late_arrivals

WEEK = dt.timedelta(days=7)


def _rows():
    """Documents made up for the test: (doc_row_id, batch_no, sent_at), with copies."""
    rows = []
    for batch in range(1, 13):
        start = BATCH_ONE_START + (batch - 1) * WEEK
        sent = [start, start - dt.timedelta(microseconds=1), start + dt.timedelta(days=6), start - 40 * WEEK, start - WEEK, start + 2 * WEEK]
        rows += [(100 * batch + k, batch, at) for k, at in enumerate(sent)]
        rows.append(rows[-3])  # a copy of a very late document
    return rows


def _expected(rows):
    counts = Counter()
    for _, batch, sent in set(rows):
        week = (sent - BATCH_ONE_START) // WEEK + 1
        if week < batch:
            counts[BATCH_ONE_START + (week - 1) * WEEK, batch - week] += 1
    return dict(counts)


@pytest.mark.parametrize("files_at_once", [None, 1])
def test_any_cut_and_a_restart_give_the_same_counts(spark, tmp_path, files_at_once):
    rows = _rows()
    table = str(tmp_path / "customer_docs.parquet")

    def deliver(part):
        spark.createDataFrame(part, "doc_row_id long, batch_no int, sent_at timestamp_ntz").coalesce(1).write.mode("append").parquet(table)

    def counted():
        found = count_late_arrivals(table_stream(spark, str(tmp_path), "customer_docs", files_at_once), str(tmp_path / "state"))
        return {(r.week_start, r.weeks_late): r.documents for r in found.collect()}

    # The cuts fall within batches, and one between a document and its copy.
    cuts = [0, 20, 34, 50, len(rows)]
    for low, high in zip(cuts, cuts[1:]):
        deliver(rows[low:high])
        if high != 20:
            assert counted() == _expected(rows[:high])
    assert counted() == _expected(rows)
