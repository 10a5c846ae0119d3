"""Writing and reading sets of tables committed together.

A load writes all its tables into a new folder and only then writes a commit record next to
them.  Readers only trust folders that have a commit record, so a load that stops part way
leaves nothing visible.  Each commit record names the batch it completes, which lets a
batch-by-batch load restart after the last committed batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shredlake.workspace import CODEC

COMMIT = "_commit"


class LoadStopped(RuntimeError):
    """Raised by a deliberately stopped write, leaving an uncommitted folder behind."""


def write_tables(tables: dict[str, DataFrame], folder: str, record: dict | None = None, stop_after: int | None = None) -> str:
    """Write every table under ``folder``, then the commit record; returns the folder.

    ``stop_after`` stops the write after that many tables, before the commit record, the way
    a lost driver would; it exists to prove that readers never see such a folder.
    """
    spark = next(iter(tables.values())).sparkSession
    names = list(tables)
    if stop_after is not None:
        names = names[:stop_after]
    run_together([lambda n=name: tables[n].write.mode("errorifexists").parquet(f"{folder}/{n}", compression=CODEC) for name in names])
    if stop_after is not None:
        raise LoadStopped(f"stopped after {stop_after} tables in {folder}")
    write_record(spark, folder, record)
    return folder


def run_together(actions: list[Callable[[], object]], threads: int = 8) -> list[object]:
    """Run independent Spark actions from driver threads so that their jobs overlap on the
    cluster; results come back in order and the first failure is raised."""
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=min(threads, len(actions))) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]


def write_record(spark: SparkSession, folder: str, record: dict | None = None) -> None:
    """Write the commit record of ``folder``; its presence is what makes the folder visible."""
    write_records(spark, folder, [{"folder": folder, **(record or {})}])


def write_records(spark: SparkSession, folder: str, records: list[dict]) -> None:
    """Write several commit records as one file, which becomes visible whole or not at all."""
    lines = F.split(F.lit("\n".join(json.dumps(r) for r in records)), "\n")
    spark.range(1, numPartitions=1).select(F.explode(lines).alias("value")).write.mode("errorifexists").text(f"{folder}/{COMMIT}")


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """The committed tables of ``folder``."""
    if not is_committed(spark, folder):
        raise FileNotFoundError(f"no committed tables in {folder}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}


def is_committed(spark: SparkSession, folder: str) -> bool:
    try:
        return spark.read.text(f"{folder}/{COMMIT}").limit(1).count() == 1
    except AnalysisException:
        return False


def commit_records(spark: SparkSession, pattern: str) -> list[dict]:
    """Commit records of every committed folder matching the glob ``pattern`` (one per commit)."""
    try:
        rows = spark.read.text(f"{pattern}/{COMMIT}").collect()
    except AnalysisException:
        return []
    return [json.loads(r.value) for r in rows]


class VersionLog:
    """Committed versions of a set of tables under one root, one folder per commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def records(self) -> list[dict]:
        return commit_records(self.spark, f"{self.root}/v-*")

    def latest(self) -> dict | None:
        recs = self.records()
        return max(recs, key=lambda r: r["seq"]) if recs else None

    def has(self, **match) -> bool:
        return any(all(r.get(k) == v for k, v in match.items()) for r in self.records())

    def commit(self, tables: dict[str, DataFrame], **record) -> dict[str, DataFrame]:
        latest = self.latest()
        seq = (latest["seq"] + 1) if latest else 1
        folder = f"{self.root}/v-{seq:08d}-{uuid.uuid4().hex[:8]}"
        write_tables(tables, folder, {"seq": seq, "tables": list(tables), **record})
        return read_tables(self.spark, folder, list(tables))

    def read(self, names: list[str]) -> dict[str, DataFrame] | None:
        latest = self.latest()
        return read_tables(self.spark, latest["folder"], names) if latest else None

    def read_all(self, name: str) -> DataFrame | None:
        """Union of table ``name`` over every committed version that has it (an append-only log)."""
        folders = [f"{r['folder']}/{name}" for r in self.records() if name in r["tables"]]
        return self.spark.read.parquet(*folders) if folders else None


class GrowingTables:
    """Tables that grow run by run, all rows of a run committed at once.

    The newest commit record names the folders that hold the tables, at most ``most_parts`` of
    them: a run that would add another writes all rows into one folder of its own instead.  So a
    table stays one scan over few folders however many runs there were.  One run at a time may
    write.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str], most_parts: int = 8):
        self.spark, self.root, self.schemas, self.most_parts = spark, root, schemas, most_parts

    def record(self) -> dict | None:
        """The newest commit record."""
        try:
            records = self.spark.read.text(f"{self.root}/run-*/{COMMIT}")
        except AnalysisException:
            return None
        newest = records.agg(F.max_by("value", F.get_json_object("value", "$.run").cast("int"))).first()[0]
        return json.loads(newest) if newest else None

    def read(self) -> dict[str, DataFrame] | None:
        """The committed tables; None before the first commit."""
        record = self.record()
        return self._tables(record["parts"]) if record else None

    def _tables(self, parts: list[str]) -> dict[str, DataFrame]:
        return {t: self.spark.read.schema(ddl).parquet(*(f"{p}/{t}" for p in parts)) for t, ddl in self.schemas.items()}

    def append(self, rows: dict[str, DataFrame], **record) -> dict:
        """Write a run's new rows of every table, then its commit record, which is returned."""
        last = self.record() or {"run": 0, "parts": []}
        run = last["run"] + 1
        folder = f"{self.root}/run-{run:08d}-{uuid.uuid4().hex[:8]}"
        parts = [*last["parts"], folder]
        if len(parts) > self.most_parts:
            stored = self._tables(last["parts"])
            rows = {t: stored[t].unionByName(df.select(stored[t].columns)) for t, df in rows.items()}
            parts = [folder]
        committed = {**record, "folder": folder, "run": run, "parts": parts}
        write_tables(rows, folder, committed)
        return committed


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count."""
    spark = next(iter(tables.values())).sparkSession
    counts = [(name, int(df.count())) for name, df in tables.items()]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)
