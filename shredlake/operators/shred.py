"""Shredding JSON text columns into rows.

``json_elements`` turns an array into one row per element with its zero-based position and
JSON text.  ``array_of_objects`` parses a body that must be one JSON array of objects, and
``object_rows`` reads each object into typed columns; ``outer=True`` keeps parents whose array
is empty or missing with one row of NULLs, as an outer lateral join does.  Everything stays
a narrow Generate over the input: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredlake.functions import json as J
from shredlake.functions.text import col_of


def array_of_objects(body: Column | str) -> Column:
    """Elements of a JSON text that is one array of objects; NULL for any other text."""
    arr = J.elements(J.parse(col_of(body)))
    return F.when(F.forall(arr, lambda e: J.is_object(e)), arr)


def json_elements(df: DataFrame, column: str, outer: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One row per element of the JSON array in ``column``: ``key`` (position) and ``value`` (JSON text)."""
    keep = keep if keep is not None else [c for c in df.columns if c != column]
    arr = J.elements(J.parse(F.col(column)))
    gen = F.posexplode_outer(arr) if outer else F.posexplode(arr)
    return df.select(*keep, gen.alias("key", "_e")).select(
        *keep, F.col("key").cast("int").alias("key"), F.when(F.col("key").isNotNull(), J.element_text(F.col("_e"))).alias("value")
    )


def explode_objects(df: DataFrame, array_col: str, index_col: str, keep: list[str], outer: bool = False) -> DataFrame:
    """One row per element of an array-of-variants column, with its zero-based position."""
    gen = F.posexplode_outer(array_col) if outer else F.posexplode(array_col)
    return df.select(*keep, gen.alias(index_col, "_e")).withColumn(index_col, F.col(index_col).cast("int"))


def text_field(e: Column, key: str, width: int | None = None) -> Column:
    """A key of an object element as text, cut to ``width`` characters when given."""
    value = J.get(e, key, "string")
    return F.substring(value, 1, width) if width else value


def int_field(e: Column, key: str) -> Column:
    """A key of an object element as an integer (JSON integer or digit string), else NULL."""
    return J.as_int(J.get(e, key))
