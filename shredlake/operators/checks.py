"""Constraint checks as jobs that return the violating rows.

Parquet tables enforce no keys or constraints, so each declared constraint becomes a query:
NOT NULL, primary and unique keys (NULLs equal, text keys spelling-insensitive), foreign keys
(a NULL reference passes), row conditions (NULL passes) and text widths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredlake.functions.text import col_of, match_key, stored_length


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def _key(df: DataFrame, column: str, text_columns: Sequence[str]) -> Column:
    return match_key(column) if column in text_columns else F.col(column)


def check_unique(df: DataFrame, keys: Sequence[str], text_columns: Sequence[str] = ()) -> DataFrame:
    """Key groups occurring more than once, with ``occurrences``; NULL keys count as equal."""
    group = [_key(df, k, text_columns).alias(f"_k{i}") for i, k in enumerate(keys)]
    out = (
        df.groupBy(*group)
        .agg(*[F.min(k).alias(k) for k in keys], F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return out.drop(*[f"_k{i}" for i in range(len(keys))])


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str, text: bool = False) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    ck = match_key(child_col) if text else F.col(child_col)
    pk = match_key(parent_col) if text else F.col(parent_col)
    parents = parent.select(pk.alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return child.where(F.col(child_col).isNotNull()).withColumn("_ref", ck).join(parents, "_ref", "left_anti").drop("_ref")


def check_condition(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes, as in a SQL CHECK."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_width(df: DataFrame, column: Column | str, limit: int) -> DataFrame:
    """Rows whose text, trailing spaces removed, has more than ``limit`` code points."""
    return df.where(stored_length(col_of(column)) > limit)
