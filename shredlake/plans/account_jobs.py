"""Customer jobs by sender account: lasting persons, and erasing an account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredlake.plans import customer_jobs as CJ
from shredlake.plans import customer_load as L
from shredlake.plans import documents as D
from shredlake.plans import store
from shredlake.workspace import new_folder

#: Accounts under which unrelated people are sent.
WALK_IN = "ACC-00-0000000"

# Tables with the rows of a person, and the entities that some of them refer to.
PERSONAL = ["NotePerson", "Abode", "CreditCard", "EmailAddress", "Phone"]
SHARED = {"Note": ("NotePerson", "note_id"), "Address": ("Abode", "address_id")}


def with_lasting_persons(judged: DataFrame, shared_accounts: Sequence[str] = (WALK_IN,)) -> DataFrame:
    """Documents with the person they describe: one per account, its first accepted document's id.

    Documents without an account, or of one that unrelated people share, are persons of their own.
    """
    own = F.col("account_ref").isNotNull() & ~F.col("account_ref").isin(*shared_accounts)
    first = D.accepted(judged).where(own).groupBy("account_ref").agg(F.min("document_id").alias("_first"))
    return judged.join(first, "account_ref", "left").withColumn(L.PERSON, F.coalesce("_first", "document_id")).drop("_first")


def load_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``customer_docs`` with one lasting person per sender account; one summary row per person.

    The person is named as in the account's first document.  Of notes, addresses, cards, emails
    and phones that several documents bring, those of the first one are stored.
    """
    judged = CJ.documents_of(spark, folder)
    described = D.accepted(with_lasting_persons(judged))
    tables = CJ.run_load(judged, new_folder(spark, "accounts"), CJ.LOAD_TS, described=described)
    parts = {"documents": described.select(F.col(L.PERSON).alias("person_id"))}
    parts |= dict(zip(("notes", "abodes", "cards", "emails", "phones"), (tables[t].select("person_id") for t in PERSONAL)))
    counted = None
    for name, rows in parts.items():
        rows = rows.select("person_id", F.lit(name).alias("part"))
        counted = rows if counted is None else counted.unionByName(rows)
    counts = counted.groupBy("person_id").agg(*(F.count(F.when(F.col("part") == name, 1)).alias(name) for name in parts))
    accounts = described.where(F.col("document_id") == F.col(L.PERSON)).select(F.col("document_id").alias("person_id"), "account_ref")
    return tables["Person"].select("person_id", "full_name").join(accounts, "person_id").join(counts, "person_id").select("person_id", "account_ref", "full_name", *parts)


def without_persons(tables: dict[str, DataFrame], persons: DataFrame) -> dict[str, DataFrame]:
    """The ten tables without some persons (person_id) and everything that was only theirs.

    A note or address goes with its last link; those that others share stay, as do all ids.
    """
    left = {t: df.join(persons, "person_id", "left_anti") if t in ("Person", *PERSONAL) else df for t, df in tables.items()}
    for entity, (links, key) in SHARED.items():
        lost = tables[links].join(persons, "person_id", "left_semi").select(key).join(left[links], key, "left_anti").distinct()
        left[entity] = tables[entity].join(lost, key, "left_anti")
    return {t: df.select(L.COLUMNS[t]) for t, df in left.items()}


def erase_account(spark: SparkSession, folder: str, account: str = WALK_IN) -> DataFrame:
    """Load ``customer_docs``, then erase all customers of one account; rows before, erased and left per table.

    The remaining tables are written together, with staging and quarantine tables that hold
    nothing of the account either.
    """
    judged = CJ.documents_of(spark, folder)
    before = CJ.run_load(judged, new_folder(spark, "erase-before"), CJ.LOAD_TS)
    theirs = F.coalesce(F.col("account_ref") == account, F.lit(False))
    persons = D.accepted(judged).where(theirs).select(F.col("document_id").alias("person_id"))
    others = judged.where(~theirs)
    out = new_folder(spark, "erase-after")
    D.quarantine(others).write.parquet(f"{out}/quarantine")
    D.staging_rows(D.accepted(others)).write.parquet(f"{out}/staging")
    store.write_tables(without_persons(before, persons), f"{out}/tables", {"erased_account": True})
    after = store.row_counts(store.read_tables(spark, f"{out}/tables", L.TABLES)).withColumnRenamed("row_count", "rows_left")
    counts = store.row_counts(before).withColumnRenamed("row_count", "rows_before").join(after, "table_name")
    return counts.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left")
