"""Audits of batch-by-batch loads: what changed between two of them, and which batch wrote a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.functions.text import match_key
from shredlake.plans import batch_jobs as BJ
from shredlake.plans import customer_jobs as CJ
from shredlake.plans import customer_load as L
from shredlake.workspace import new_folder

# Columns by which a load recognises a stored row; the id is each table's first column.
LOAD_KEYS = {
    "Person": ["person_id"],
    "Note": ["note_start"],
    "NotePerson": ["person_id", "note_id"],
    "AddressType": ["type_of_address"],
    "Address": ["full_address"],
    "Abode": ["person_id", "address_id"],
    "CreditCard": ["person_id", "card_number"],
    "EmailAddress": ["person_id", "email_address"],
    "PhoneType": ["type_of_phone"],
    "Phone": ["person_id", "dialling_number"],
}


def table_drift(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """One row comparing two states of a table row by row.

    rows_before, rows_after, rows_added and rows_removed (ids in one state only), rows_changed
    (any column differs) and ids_reused (the load would recognise another row under the id).
    Text ids and keys compare ignoring case and trailing spaces.
    """
    columns = L.COLUMNS[name]
    text = {f.name for f in before.schema if f.dataType.simpleString() == "string"}
    same = lambda c, row: match_key(F.col(f"{row}.{c}")) if c in text else F.col(f"{row}.{c}")
    sides = [df.select(F.struct(*columns).alias(row)).withColumn("_id", same(columns[0], row)) for df, row in ((before, "old"), (after, "new"))]
    both = sides[0].join(sides[1], "_id", "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    reused = ~reduce(lambda a, b: a & b, (same(c, "old").eqNullSafe(same(c, "new")) for c in LOAD_KEYS[name]))
    counts = {
        "rows_before": old,
        "rows_after": new,
        "rows_added": ~old,
        "rows_removed": ~new,
        "rows_changed": old & new & ~F.col("old").eqNullSafe(F.col("new")),
        "ids_reused": old & new & reused,
    }
    return both.agg(*(F.count(F.when(found, 1)).alias(c) for c, found in counts.items())).select(F.lit(name).alias("table_name"), *counts)


def load_drift(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``table_drift`` of each of the ten tables between two loads."""
    return reduce(DataFrame.unionByName, (table_drift(before[t], after[t], t) for t in L.TABLES))


def table_drift_between_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first half of the weeks, then all, then all again, and compare the tables after each."""
    judged, root = CJ.documents_of(spark, folder), new_folder(spark, "drift")
    runs = [
        BJ.load_pending(judged.where(F.col("batch_no") <= 26), root),
        BJ.load_pending(judged, root),
        BJ.load_pending(judged, root, again=True),
    ]
    first, second, third = (BJ.committed_tables(spark, record) for record in runs)
    found = {"restart": load_drift(first, second), "rerun": load_drift(second, third)}
    restart, rerun = (rows.select(F.lit(name).alias("comparison"), "*") for name, rows in found.items())
    return restart.unionByName(rerun)


def note_link_history(spark: SparkSession, folder: str) -> DataFrame:
    """The batch that linked each person to a note, and the one that stored the note."""
    record = BJ.load_pending(CJ.documents_of(spark, folder), new_folder(spark, "note-history"))
    links, notes = (BJ.committed_table(spark, record, t, L.SCHEMAS[t], with_batch=True) for t in ("NotePerson", "Note"))
    stored = notes.select("note_id", F.col(BJ.PART).alias("stored_batch"))
    return links.join(stored, "note_id").select("person_id", "note_id", F.col(BJ.PART).alias("linked_batch"), "stored_batch")
