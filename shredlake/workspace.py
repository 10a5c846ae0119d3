"""Where jobs keep intermediate and output tables.

Jobs cut lineage with reliable checkpoints and write their tables under the shared folder
that the cluster names in ``spark.checkpoint.dir``.  The folder is read from the session;
nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints and tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder if it has no checkpoint folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


# Loads write every document's text several times, as parts, fragments and table rows; zstd takes over
# a quarter less disk for them than Parquet's usual codec.
CODEC = "zstd"


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the shared folder (not created until written)."""
    return "/".join([shared_dir(spark), "shredlake", *parts, uuid.uuid4().hex])


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame with a reliable checkpoint so later actions reuse it and a lost
    executor recomputes nothing non-deterministic."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table under the shared folder and read again.

    Large rows take a fraction of a checkpoint's disk, and later jobs read only the columns they use.
    """
    folder = new_folder(df.sparkSession, "rows")
    df.write.parquet(folder, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def growing(df: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the input, so that it is shuffled and not broadcast.

    Spark estimates sizes from compressed files and average rows.  For a few narrow columns of
    nested documents the estimate is far too small, and the driver would collect them all.
    """
    return df.hint("merge")
