"""Documents that arrive after their week was loaded, counted as they arrive.

Documents are delivered in weekly batches, in ascending order, but may have been written any
number of weeks earlier.  The watermark therefore follows the week of delivery, not the time of
writing: it moves on with the batches, so a document is never too late to count, while the ids
kept to recognise copies are only those of the newest weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.plans.reports import BATCH_ONE_START
from shredlake.streaming.jobs import table_stream
from shredlake.workspace import new_folder

_WEEK = 7 * 24 * 3600

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT doc_row_id, batch_no, sent_at FROM customer_docs),
w AS (SELECT *, CAST(floor(date_diff('day', DATE '2026-01-05', CAST(sent_at AS DATE)) / 7) AS INTEGER) + 1 AS week_no FROM d)
SELECT TIMESTAMP '2026-01-05 00:00:00' + to_days(7 * (week_no - 1)) AS week_start,
       CAST(batch_no - week_no AS INTEGER) AS weeks_late, count(*) AS documents
FROM w WHERE batch_no > week_no GROUP BY ALL
"""


def late_arrivals(docs: DataFrame) -> DataFrame:
    """(week_start, weeks_late) of each distinct document of a stream that was written in a week
    before the one it was delivered in.

    Copies of a document come with the same batch.  ``docs`` must deliver batches in ascending
    order; a batch may be spread over several micro-batches.
    """
    week_one = F.lit(BATCH_ONE_START).cast("timestamp_ntz")
    week = F.floor(F.datediff(F.col("sent_at").cast("timestamp_ntz"), week_one) / 7).cast("int") + 1
    first = int(BATCH_ONE_START.replace(tzinfo=dt.timezone.utc).timestamp())
    delivered = F.timestamp_seconds(F.lit(first) + (F.col("batch_no").cast("long") - 1) * _WEEK)
    late = docs.select("doc_row_id", delivered.alias("delivered"), week.alias("week"), (F.col("batch_no") - week).cast("int").alias("weeks_late")).where("weeks_late > 0")
    late = late.withWatermark("delivered", "7 days").dropDuplicates(["doc_row_id", "delivered"])
    return late.select((week_one + F.make_dt_interval(days=(F.col("week") - 1) * 7)).alias("week_start"), "weeks_late")


def count_late_arrivals(docs: DataFrame, root: str) -> DataFrame:
    """Take in what the stream ``docs`` has now and count all late documents taken in so far.

    ``root`` keeps the stream's checkpoint and the late documents; a further call with the same
    ``root`` continues after the last completed micro-batch.
    """
    found = f"{root}/late"
    sink = late_arrivals(docs).writeStream.format("parquet").option("path", found).option("checkpointLocation", f"{root}/checkpoint")
    sink.trigger(availableNow=True).start().awaitTermination()
    late = docs.sparkSession.read.schema("week_start timestamp_ntz, weeks_late int").parquet(found)
    return late.groupBy("week_start", "weeks_late").agg(F.count(F.lit(1)).alias("documents"))


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late documents per week of writing and number of weeks late."""
    return count_late_arrivals(table_stream(spark, folder, "customer_docs"), new_folder(spark, "stream-late-arrivals"))
