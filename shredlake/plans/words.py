"""Counting-word payloads: shredding, merging into the keyed word table, export and pivot.

Flat payloads carry one region as a column and a JSON array of {number, word}; nested
payloads carry an array of {region, sequence: [{number, word}]}.  Both are shredded with
narrow generators and merged with ``operators.merge.sequential_upsert``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredlake.functions import json as J
from shredlake.functions.text import match_key
from shredlake.operators import merge as M
from shredlake.operators.shred import array_of_objects, int_field, text_field

FLAT_WORD_WIDTH = 20
NESTED_REGION_WIDTH = 30
NESTED_WORD_WIDTH = 30


def flat_payload_frame(word_payloads: DataFrame) -> DataFrame:
    """Payloads with their parsed element array (NULL unless the body is an array of objects)."""
    return word_payloads.withColumn("_arr", array_of_objects("body"))


def shred_flat(word_payloads: DataFrame, word_width: int | None = FLAT_WORD_WIDTH) -> DataFrame:
    """One typed row per element of each flat payload, tagged with the payload's region."""
    p = flat_payload_frame(word_payloads)
    rows = p.select("payload_id", "region", "sent_at", F.posexplode("_arr").alias("element_index", "_e"))
    return rows.select(
        "payload_id",
        F.col("element_index").cast("int").alias("element_index"),
        "region",
        int_field(F.col("_e"), "number").alias("number"),
        text_field(F.col("_e"), "word", word_width).alias("word"),
        "sent_at",
    )


def flatten_nested(region_payloads: DataFrame) -> DataFrame:
    """One row per sequence element of each region object; empty sequences give one NULL row."""
    p = region_payloads.withColumn("_arr", array_of_objects("body"))
    regions = p.select("payload_id", "sent_at", F.posexplode("_arr").alias("doc_index", "_r"))
    regions = regions.select(
        "payload_id",
        "sent_at",
        F.col("doc_index").cast("int").alias("doc_index"),
        text_field(F.col("_r"), "region", NESTED_REGION_WIDTH).alias("region"),
        J.elements(J.get(F.col("_r"), "sequence")).alias("_seq"),
    )
    seq = F.when(F.size("_seq") > 0, F.col("_seq"))
    rows = regions.select(
        "payload_id", "sent_at", "doc_index", "region", F.posexplode_outer(seq).alias("element_index", "_e")
    )
    return rows.select(
        "payload_id",
        "doc_index",
        F.col("element_index").cast("int").alias("element_index"),
        "region",
        F.when(J.is_object(F.col("_e")), int_field(F.col("_e"), "number")).alias("number"),
        F.when(J.is_object(F.col("_e")), text_field(F.col("_e"), "word", NESTED_WORD_WIDTH)).alias("word"),
        "sent_at",
    )


def _payload_heads(payloads: DataFrame, no_region: Column) -> DataFrame:
    return payloads.select("payload_id", "sent_at", array_of_objects("body").isNotNull().alias("parses"), no_region.alias("no_region"))


def upsert_flat(stored: DataFrame, word_payloads: DataFrame, insert_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Merge flat payloads into the word table; returns (table, rejected payloads)."""
    elements = shred_flat(word_payloads).select("payload_id", "region", "number", "word")
    return M.sequential_upsert(stored, _payload_heads(word_payloads, F.col("region").isNull()), elements, insert_only)


def upsert_nested(stored: DataFrame, region_payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge nested region payloads into the word table; returns (table, rejected payloads)."""
    elements = flatten_nested(region_payloads).select("payload_id", "region", "number", "word")
    return M.sequential_upsert(stored, _payload_heads(region_payloads, F.lit(False)), elements)


FLAT, NESTED = 0, 1  # of payloads sent at one time, flat ones are applied first


def merge_feeds(stored: DataFrame, word_payloads: DataFrame, region_payloads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge flat and nested payloads into the word table in the order sent.

    Returns (table, log of changes, rejected payloads).  Both feeds may use the same ids, so a
    payload is known by its kind and id: the two last frames have payload_kind and payload_id.
    """
    known = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col("payload_id").alias("id")).alias("payload_id")
    columns = ["region", "number", "word"]
    elements = shred_flat(word_payloads).select(known(FLAT), *columns).unionByName(flatten_nested(region_payloads).select(known(NESTED), *columns))
    flat = _payload_heads(word_payloads, F.col("region").isNull()).withColumn("payload_id", known(FLAT))
    nested = _payload_heads(region_payloads, F.lit(False)).withColumn("payload_id", known(NESTED))
    table, log, rejected = M.logged_upsert(stored, flat.unionByName(nested), elements)
    kind = F.when(F.col("payload_id.kind") == FLAT, F.lit("flat")).otherwise(F.lit("nested")).alias("payload_kind")
    name = lambda rows: rows.select(kind, F.col("payload_id.id").alias("payload_id"), *[c for c in rows.columns if c != "payload_id"])
    return table, name(log), name(rejected)


# ---- export ----


def export_regions(words: DataFrame) -> DataFrame:
    """One JSON array of {"number","word"} objects per region, sorted by number.

    Fields with NULL values are left out; strings keep non-ASCII characters as they are.
    A region's array has one object per stored number, so each document stays bounded.
    """
    grouped = words.groupBy("region").agg(
        F.sort_array(F.collect_list(F.struct("number", "word"))).alias("_items"), F.count(F.lit(1)).alias("element_count")
    )
    return grouped.select("region", F.to_json("_items").alias("words_json"), "element_count")


def shred_export(exported: DataFrame) -> DataFrame:
    """Shred exported region documents back into (region, number, word), words uncut."""
    rows = exported.select("region", F.explode(array_of_objects("words_json")).alias("_e"))
    return rows.select("region", int_field(F.col("_e"), "number").alias("number"), text_field(F.col("_e"), "word").alias("word"))


# ---- pivot ----


def pivot_words(words: DataFrame, labels: list[str], fill: str = "") -> DataFrame:
    """One row per number and one column per label holding the greatest word of that region.

    Regions match labels ignoring case and trailing spaces; a label with no word gets
    ``fill``; regions without a label add no column but keep their number's row.  The
    labels are passed explicitly, so the pivot is one grouped pass with no discovery job.
    """
    keys = [lbl.rstrip(" ").lower() for lbl in labels]
    distinct_keys = list(dict.fromkeys(keys))
    pivoted = words.withColumn("_rk", match_key("region")).groupBy("number").pivot("_rk", distinct_keys).agg(F.max("word"))
    cols = [F.coalesce(F.col(f"`{k}`"), F.lit(fill)).alias(lbl) for lbl, k in zip(labels, keys, strict=True)]
    return pivoted.select("number", *cols)
