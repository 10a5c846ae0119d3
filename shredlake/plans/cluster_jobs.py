"""Grouping jobs over customer documents and their tables: households, identities and
near-duplicate notes.  Each takes (spark, data_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.functions.text import cut, match_key
from shredlake.operators.graph import connected_components
from shredlake.operators.similarity import near_duplicate_pairs
from shredlake.plans import customer_jobs as CJ
from shredlake.plans import documents as D
from shredlake.workspace import growing


def households(tables: dict[str, DataFrame]) -> DataFrame:
    """People connected by having lived at the same full address (county not compared)."""
    lived = tables["Abode"].select("person_id", "address_id").join(
        growing(tables["Address"].select("address_id", match_key("full_address").alias("g"))), "address_id"
    )
    comps = connected_components(lived.select("person_id"), lived, node="person_id", group="g")
    return comps.select("person_id", F.col("component").alias("household_id"), F.col("size").alias("household_size"))


def identities(accepted: DataFrame) -> DataFrame:
    """Documents linked by a shared email address, card number or phone number, transitively."""
    emails = D.email_elements(accepted).select(
        "document_id", F.struct(F.lit("email").alias("kind"), match_key(cut("email_raw", D.EMAIL_WIDTH)).alias("v")).alias("g")
    )
    cards = D.card_elements(accepted).select(
        "document_id", F.struct(F.lit("card").alias("kind"), match_key(cut("card_number_raw", D.CARD_NUMBER_WIDTH)).alias("v")).alias("g")
    )
    phones = D.phone_elements(accepted).select(
        "document_id", F.struct(F.lit("phone").alias("kind"), match_key(cut("dialling_number", D.DIALLING_WIDTH)).alias("v")).alias("g")
    )
    links = emails.unionByName(cards).unionByName(phones).where(F.col("g.v").isNotNull())
    comps = connected_components(accepted.select("document_id"), links, node="document_id", group="g")
    return comps.select(F.col("document_id").alias("person_id"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size"))


def household_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return households(CJ.loaded_tables(spark, folder))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identities(CJ.accepted_of(spark, folder))


def near_duplicate_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored notes whose 3-word shingle sets have Jaccard similarity of at least 0.7."""
    notes = CJ.loaded_tables(spark, folder)["Note"]
    pairs = near_duplicate_pairs(notes, "note_id", "note", threshold=0.7)
    return pairs.select(F.col("id_a").alias("note_id_a"), F.col("id_b").alias("note_id_b"))
