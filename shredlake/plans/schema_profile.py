"""Which keys and value types a collection of JSON documents really has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.functions import json as J
from shredlake.plans import documents as D
from shredlake.sources.tables import read_table
from shredlake.workspace import freeze

_NAMES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _json_type(v: Column) -> Column:
    kind = J.kind(v)
    named = reduce(lambda found, k: found.when(kind == k, F.lit(_NAMES[k])), list(_NAMES)[1:], F.when(kind == "OBJECT", F.lit("object")))
    return F.when(v.isNull(), F.lit("invalid")).otherwise(named.otherwise(F.lit("number")))


def profile_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """path, json_type, documents and occurrences of every JSON value at every depth.

    ``$`` is the document itself, ``."key"`` a value in an object and ``[]`` an element of an
    array.  A text that isn't valid JSON counts as one value of type ``invalid``.  The values are
    walked level by level, so the number of jobs is that of the deepest document's levels.
    """
    level = docs.select(F.col(id_col).alias("id"), F.lit("$").alias("path"), J.parse(text_col).alias("v"))
    counts = []
    while True:
        level = freeze(level.withColumn("json_type", _json_type(F.col("v"))))
        if level.isEmpty() and counts:
            return reduce(DataFrame.unionByName, counts)
        per_document = level.groupBy("path", "json_type", "id").agg(F.count(F.lit(1)).alias("n"))
        counts.append(per_document.groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("occurrences")))
        fields = level.where("json_type = 'object'").select("id", "path", F.explode(J.get(F.col("v"), None, "map<string, variant>")).alias("key", "v"))
        items = level.where("json_type = 'array'").select("id", F.concat("path", F.lit("[]")).alias("path"), F.explode(J.elements(F.col("v"))).alias("v"))
        level = fields.select("id", F.concat("path", F.lit('."'), "key", F.lit('"')).alias("path"), "v").unionByName(items)


def collection_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of the delivered customer documents, repeated rows counted once."""
    return profile_documents(D.deliveries(read_table(spark, folder, "customer_docs")), "doc_row_id", "doc")
