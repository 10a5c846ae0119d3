"""Structured Streaming jobs: payload merges, document loads, quarantine and weekly counts.

Sources are read with ``readStream`` from table files; sinks write through ``foreachBatch``
into versioned folders under the shared checkpoint folder.  Every micro-batch writes a new
version and then its commit record, naming the epoch (and batch) it applied; a replayed
epoch finds its record and does nothing, which together with the stream's checkpoint gives
exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shredlake.plans import documents as D
from shredlake.plans import store
from shredlake.plans import words as W
from shredlake.plans import batch_jobs as BJ
from shredlake.plans.customer_jobs import judged_documents
from shredlake.plans.reports import BATCH_ONE_START
from shredlake.sources.tables import read_table
from shredlake.workspace import new_folder


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` in ``folder`` (a file or a folder)."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A one-character class turns the path into a pattern, which the file source accepts
    # for a single file as well as for a folder of files.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler``, recording progress in ``checkpoint``."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---- word payload merges ----


def _ids_schema() -> T.StructType:
    return T.StructType([T.StructField("payload_id", T.LongType())])


def word_merge_handler(
    log: store.VersionLog, stored: DataFrame, merge: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler merging each micro-batch of payloads into the latest table version."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.has(epoch=epoch):
            return
        current = log.read(["table"])
        table = current["table"] if current else stored
        seen = log.read_all("applied")
        fresh = batch.dropDuplicates(["payload_id"])
        if seen is not None:
            fresh = fresh.join(seen, "payload_id", "left_anti")
        merged, rejected = merge(table, fresh)
        log.commit({"table": merged, "rejected": rejected, "applied": fresh.select("payload_id")}, epoch=epoch)

    return handle


def stream_word_merge(spark: SparkSession, folder: str, source: str, merge, max_files: int | None = None) -> DataFrame:
    root = new_folder(spark, f"stream-{source}")
    log = store.VersionLog(spark, f"{root}/versions")
    stored = read_table(spark, folder, "counting_words")
    stream = table_stream(spark, folder, source, max_files)
    handler = word_merge_handler(log, stored, merge)
    run_until_drained(stream, handler, f"{root}/checkpoint")
    # A restart from the same checkpoint finds nothing new and leaves the result unchanged.
    run_until_drained(table_stream(spark, folder, source, max_files), handler, f"{root}/checkpoint")
    return log.read(["table"])["table"]


def stream_word_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Flat payloads merged continuously; the final table equals the batch upsert's."""
    return stream_word_merge(spark, folder, "word_payloads", W.upsert_flat)


def stream_region_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Nested region payloads merged continuously; the final table equals the batch upsert's."""
    return stream_word_merge(spark, folder, "region_payloads", W.upsert_nested)


# ---- customer document loads ----


def document_load_handler(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler merging each micro-batch of document rows into the ten tables.

    Rows already delivered by a committed batch are dropped, the rest are numbered on from
    the number of documents loaded so far (the whole-table numbering, because batches
    arrive in ascending batch_no) and loaded batch by batch with one commit per batch.  A
    replayed epoch therefore only loads what no commit covers.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        done = BJ.last_commit(spark, root)
        fresh, offset = batch, 0
        if done:
            seen = BJ.committed_table(spark, done, "delivered", "doc_row_id bigint")
            fresh = fresh.join(seen, "doc_row_id", "left_anti")
            offset = done["documents"]
            # Rows arriving after their batch was committed load with the next batch.
            fresh = fresh.withColumn("batch_no", F.greatest("batch_no", F.lit(done["batch_no"] + 1)))
        # Every table is derived from the parsed documents, which are therefore written first.
        judged = judged_documents(fresh, first_id=offset)
        BJ.load_pending(judged, root, extra={"delivered": judged.select("doc_row_id", "batch_no")})

    return handle


def stream_document_load(spark: SparkSession, folder: str) -> DataFrame:
    """Documents loaded continuously into the ten tables; final row counts per table."""
    root = new_folder(spark, "stream-documents")
    handler = document_load_handler(f"{root}/tables")
    for _ in range(2):
        # The second run restarts from the checkpoint, finds nothing new and changes nothing.
        run_until_drained(table_stream(spark, folder, "customer_docs"), handler, f"{root}/checkpoint")
    return store.row_counts(BJ.committed_tables(spark, BJ.last_commit(spark, f"{root}/tables")))


def stream_quarantine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected documents appended to a quarantine table as they arrive (exactly once)."""
    root = new_folder(spark, "stream-quarantine")
    out = f"{root}/quarantine"

    def start() -> None:
        rejected = D.rejected(D.typed_documents(table_stream(spark, folder, "customer_docs")), ["doc_row_id", "file_name", "position"])
        query = (
            # Only the ids of rejected documents are kept to recognise copies, not those of all.
            rejected.dropDuplicates(["doc_row_id"])
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    start()
    start()
    return spark.read.parquet(out)


def stream_weekly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per week of writing, late arrivals kept for five weeks past their week."""
    root = new_folder(spark, "stream-weeks")
    log = store.VersionLog(spark, f"{root}/versions")
    week_one = F.lit(BATCH_ONE_START).cast("timestamp_ntz")

    def build() -> DataFrame:
        docs = table_stream(spark, folder, "customer_docs")
        # Watermarks need an instant: read the zone-less wall-clock time as UTC, whatever the session zone.
        micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', cast(sent_at as timestamp_ntz))")
        docs = docs.withColumn("event_time", F.timestamp_micros(micros))
        docs = docs.withWatermark("event_time", "5 weeks").dropDuplicates(["doc_row_id", "event_time"])
        week_no = F.floor(F.datediff(F.col("sent_at").cast("timestamp_ntz"), week_one) / 7) + 1
        # Windows are aligned to the Monday 2026-01-05: epoch day 0 is a Thursday, four days before a Monday.
        weekly = docs.groupBy(F.window("event_time", "7 days", "7 days", "4 days").alias("w")).agg(
            F.count(F.lit(1)).alias("documents"), F.sum((F.col("batch_no") > week_no).cast("long")).alias("late_documents")
        )
        start = F.expr("timestampadd(MICROSECOND, unix_micros(w.start), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
        return weekly.select(start.alias("week_start"), "documents", "late_documents")

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.has(epoch=epoch):
            return
        current = log.read(["weeks"])
        updated = batch
        if current:
            updated = current["weeks"].join(batch.select("week_start"), "week_start", "left_anti").unionByName(batch)
        log.commit({"weeks": updated}, epoch=epoch)

    for _ in range(2):
        query = (
            build().writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return log.read(["weeks"])["weeks"]
