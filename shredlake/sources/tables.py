"""Reading the stored input tables of a data folder.

Tables whose rows carry whole payloads or files of JSON text are parsed row by row, which is the
costliest work of most jobs.  Their rows are dealt out by row key before any parsing, however
the files are cut.  Delivered documents are dealt out anyway when copies are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Row key of each table to deal out.
TEXT_TABLE_KEYS = {"customer_files": "file_name", "word_payloads": "payload_id", "region_payloads": "payload_id"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    key = TEXT_TABLE_KEYS.get(name)
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key) if key else df
