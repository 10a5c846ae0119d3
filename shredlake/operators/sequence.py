"""Values of the row before, in an order within each key.

A window over a key would put all rows of a hot key into one task.  Here the rows are cut into
ranges of (key, order), so a hot key is spread over as many tasks as its share asks for; each
range then takes over one row from the range before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredlake.workspace import freeze


def with_previous(rows: DataFrame, keys: Sequence[str], order_by: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the key's row before this one in ``order_by`` (nulls first).

    A key's first row gets NULL.  Keys must not be NULL, and no two rows of a key may tie.
    """
    order = [F.col(c).asc_nulls_first() for c in (*keys, order_by)]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = freeze(rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    last = ranged.groupBy("_part").agg(F.max(F.struct(*keys, order_by, value)).alias("_last"))
    # One row per range: the window and the broadcast are bounded by the number of ranges.
    taken = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_taken"))
    within = Window.partitionBy("_part", *keys).orderBy(F.col(order_by).asc_nulls_first())
    placed = ranged.withColumn("_at", F.row_number().over(within)).withColumn("_before", F.lag(value).over(within))
    same_key = F.lit(True)
    for key in keys:
        same_key = same_key & (F.col(key) == F.col(f"_taken.{key}"))
    before = F.when(F.col("_at") > 1, F.col("_before")).when(same_key, F.col(f"_taken.{value}"))
    return placed.join(F.broadcast(taken), "_part").withColumn(name, before).drop("_part", "_at", "_before", "_taken")
