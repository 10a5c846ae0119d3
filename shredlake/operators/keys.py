"""Surrogate keys and spelling-insensitive de-duplication.

``assign_ids`` numbers rows 1, 2, ... (after a start value) in a total order without moving
all rows to one task: rows are range-partitioned on the order, sorted within partitions,
frozen, and each partition adds the row count of the partitions before it.  Only one number
per partition reaches the driver, so the collect is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredlake.functions.text import col_of, match_key
from shredlake.workspace import freeze

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _order_expr(c: Column | str) -> Column:
    return col_of(c).asc_nulls_first() if isinstance(c, str) else c


def assign_ids(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    start_after: int = 0,
    num_partitions: int | None = None,
    hold: Callable[[DataFrame], DataFrame] = freeze,
    copies: bool = True,
) -> DataFrame:
    """Add ``id_col`` = start_after + 1-based position of each row in ``order_by`` (nulls first).

    Ties keep an arbitrary but fixed order, because the numbered rows are checkpointed.
    ``hold`` materialises them in another way: it may add or drop columns of a row, but returns
    every row, with the columns that it doesn't know.  Without ``copies``, one of the rows that are
    equal in all columns of ``order_by`` is kept; they meet in one range, so no shuffle is added.
    Unless ``num_partitions`` is given, few rows get few partitions.
    """
    order = [_order_expr(c) for c in order_by]
    ranged = rows.repartitionByRange(num_partitions, *order) if num_partitions else rows.repartitionByRange(*order)
    if not copies:
        ranged = ranged.dropDuplicates(list(order_by))
    ranged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS))
    )
    ranged = hold(ranged)
    counts = dict(ranged.groupBy("_part").count().collect())
    # The first id of every partition is a constant of the plan, so using the ids takes no join.
    firsts = accumulate((counts.get(p, 0) for p in range(max(counts, default=0))), initial=start_after + 1)
    first = F.get(F.split(F.lit(",".join(map(str, firsts))), ",").cast("array<bigint>"), F.col("_part"))
    return ranged.withColumn(id_col, first + F.col("_local")).drop("_part", "_local")


def max_id(table: DataFrame | None, id_col: str) -> int:
    """Largest stored id, 0 for an empty or missing table."""
    if table is None:
        return 0
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def smallest_spelling(df: DataFrame, keys: Sequence[str], spelled: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per group of spellings equal ignoring case and trailing spaces.

    ``keys`` are grouped on their comparison key and each column of ``spelled`` keeps its
    binary-smallest spelling in the group (each chosen separately).  Partial aggregation runs
    before the shuffle, so a hot key costs one row per map task.
    """
    group = [match_key(k).alias(f"_k_{k}") for k in keys]
    aggs = [F.min(c).alias(c) for c in spelled]
    out = df.groupBy(*group).agg(*aggs, *extra_aggs)
    return out.drop(*[f"_k_{k}" for k in keys])


def new_rows(rows: DataFrame, target: DataFrame | None, on: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Rows of ``rows`` with no match in ``target`` under the given key pairs (a left anti-join)."""
    if target is None:
        return rows
    cond = None
    for left, right in on:
        c = left == right
        cond = c if cond is None else cond & c
    return rows.join(target, cond, "left_anti")
