"""Reports over delivered documents and over the ten loaded tables.

Per-person and per-key summaries are single grouped passes (partial aggregation before the
shuffle).  Ordered comparisons within an account use ranks from ``assign_ids``, whose range
partitioning splits a hot account across tasks, instead of a window over the account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shredlake.functions import json as J
from shredlake.functions.text import cut, match_key
from shredlake.operators.keys import assign_ids, max_id
from shredlake.plans import documents as D

BATCH_ONE_START = dt.datetime(2026, 1, 5, 0, 0, 0)


# ---- deliveries and accounts ----


def duplicate_deliveries(customer_docs: DataFrame) -> DataFrame:
    return (
        customer_docs.groupBy("doc_row_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("file_name").alias("file_name"),
            F.min("position").alias("position"),
            F.min("batch_no").alias("batch_no"),
        )
        .where(F.col("copies") > 1)
    )


def account_summary(deliveries: DataFrame) -> DataFrame:
    """Per account reference: first and last sent time, documents and batches."""
    return (
        deliveries.where(F.col("account_ref").isNotNull())
        .groupBy("account_ref")
        .agg(
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
            F.count(F.lit(1)).alias("documents"),
            F.countDistinct("batch_no").alias("batches"),
        )
    )


def register_accounts(deliveries: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The account registry: stored accounts keep their ids, new ones are numbered after them
    in order of (first_seen, account_ref).  Stored accounts without deliveries stay as they are."""
    summary = account_summary(deliveries)
    if stored is None:
        return assign_ids(summary, ["first_seen", "account_ref"], "account_id")
    known = summary.join(stored.select("account_ref", "account_id"), "account_ref")
    new = summary.join(stored.select("account_ref"), "account_ref", "left_anti")
    absent = stored.join(summary.select("account_ref"), "account_ref", "left_anti")
    added = assign_ids(new, ["first_seen", "account_ref"], "account_id", start_after=max_id(stored, "account_id"))
    return known.unionByName(absent).unionByName(added)


def repeated_document_content(parsed: DataFrame) -> DataFrame:
    """Documents equal as parsed JSON under different delivery rows."""
    canonical = F.to_json(F.col("v"))
    return (
        parsed.groupBy(canonical.alias("_content"))
        .agg(
            F.min("doc_row_id").alias("first_doc_row_id"),
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("account_ref").alias("accounts"),
        )
        .where(F.col("copies") >= 2)
        .drop("_content")
    )


def batch_start(batch_no: F.Column) -> F.Column:
    """Start of a weekly batch: 2026-01-05 plus 7 days per batch after the first."""
    return F.lit(BATCH_ONE_START).cast("timestamp_ntz") + F.make_dt_interval(days=(batch_no - 1) * 7)


def late_documents(deliveries: DataFrame) -> DataFrame:
    start = batch_start(F.col("batch_no"))
    week_us = 7 * 86400 * 1_000_000
    late = deliveries.withColumn("_start", start).where(F.col("sent_at").cast("timestamp_ntz") < F.col("_start"))
    diff = F.expr("timestampdiff(MICROSECOND, cast(sent_at as timestamp_ntz), _start)")
    return late.select(
        "doc_row_id",
        "batch_no",
        F.col("sent_at").cast("timestamp_ntz").alias("sent_at"),
        F.ceil(diff / F.lit(week_us)).cast("int").alias("weeks_late"),
    )


def account_history_changes(accepted: DataFrame) -> DataFrame:
    """For each account's documents in (sent_at, doc_row_id) order, the top-level keys that
    changed since the previous document."""
    docs = accepted.where(F.col("account_ref").isNotNull()).select(
        "account_ref",
        "sent_at",
        "doc_row_id",
        F.transform_values(J.get(F.col("v"), None, "map<string,variant>"), lambda k, x: J.element_text(x)).alias("_m"),
    )
    ranked = assign_ids(docs, ["account_ref", "sent_at", "doc_row_id"], "_rank")
    prev = ranked.select(
        (F.col("_rank") + 1).alias("_rank"),
        F.col("account_ref").alias("_prev_account"),
        F.col("doc_row_id").alias("previous_doc_row_id"),
        F.col("_m").alias("_pm"),
    )
    pairs = ranked.join(prev, "_rank").where(F.col("account_ref") == F.col("_prev_account"))
    keys = F.array_union(F.map_keys("_m"), F.map_keys("_pm"))
    changed = F.filter(keys, lambda k: ~F.element_at("_m", k).eqNullSafe(F.element_at("_pm", k)))
    return pairs.select("doc_row_id", "account_ref", "previous_doc_row_id", F.array_sort(changed).alias("changed_keys"))


def address_county_conflicts(accepted: DataFrame) -> DataFrame:
    rows = D.dated_addresses(accepted).select(
        "document_id", cut("full_address", D.FULL_ADDRESS_WIDTH).alias("full_address"), "county"
    )
    per_county = rows.groupBy(match_key("full_address").alias("_k"), match_key("county").alias("_c")).agg(
        F.min("full_address").alias("full_address"), F.min("county").alias("county")
    )
    counties = per_county.groupBy("_k").agg(
        F.min("full_address").alias("full_address"), F.sort_array(F.collect_list("county")).alias("counties")
    )
    persons = rows.groupBy(match_key("full_address").alias("_k")).agg(F.countDistinct("document_id").alias("persons"))
    return counties.where(F.size("counties") >= 2).join(persons, "_k").select("full_address", "counties", "persons")


# ---- reports over the ten tables ----


def person_profile_summary(t: dict[str, DataFrame]) -> DataFrame:
    """One row per person with counts of everything linked to them, in one grouped pass."""
    none_l, none_ts = F.lit(None).cast("long"), F.lit(None).cast("timestamp_ntz")

    def tagged(name: str, df: DataFrame, address: F.Column = none_l, start: F.Column = none_ts) -> DataFrame:
        return df.select("person_id", F.lit(name).alias("_kind"), address.alias("_address"), start.alias("_start"))

    links = (
        tagged("abode", t["Abode"], F.col("address_id"), F.col("start_date"))
        .unionByName(tagged("card", t["CreditCard"]))
        .unionByName(tagged("email", t["EmailAddress"]))
        .unionByName(tagged("phone", t["Phone"]))
        .unionByName(tagged("note", t["NotePerson"]))
    )

    def n(kind: str) -> F.Column:
        return F.sum((F.col("_kind") == kind).cast("long")).alias(f"{kind}s")

    counts = links.groupBy("person_id").agg(
        n("abode"),
        F.countDistinct(F.when(F.col("_kind") == "abode", F.col("_address"))).alias("addresses"),
        n("card"),
        n("email"),
        n("phone"),
        n("note"),
        F.min(F.when(F.col("_kind") == "abode", F.col("_start"))).alias("first_moved_in"),
    )
    out = t["Person"].select("person_id", "full_name").join(counts, "person_id", "left")
    zero = ["abodes", "addresses", "cards", "emails", "phones", "notes"]
    return out.select(
        "person_id", "full_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero], "first_moved_in"
    )


def current_addresses(t: dict[str, DataFrame]) -> DataFrame:
    open_abodes = t["Abode"].where(F.col("end_date").isNull() & F.col("start_date").isNotNull())
    best = open_abodes.groupBy("person_id").agg(
        F.max_by(F.struct("abode_id", "address_id", "type_of_address", "start_date"), F.struct(F.col("start_date"), -F.col("abode_id"))).alias("b")
    )
    picked = best.select("person_id", "b.*")
    return picked.join(t["Address"].select("address_id", "full_address", "county"), "address_id", "left").select(
        "person_id", "abode_id", "address_id", "full_address", "county", "type_of_address", "start_date"
    )


def shared_addresses(t: dict[str, DataFrame]) -> DataFrame:
    use = t["Abode"].groupBy("address_id").agg(
        F.countDistinct("person_id").alias("persons"), F.count(F.lit(1)).alias("abodes")
    )
    return (
        use.where(F.col("persons") >= 2)
        .join(t["Address"].select("address_id", "full_address", "county"), "address_id")
        .select("address_id", "full_address", "county", "persons", "abodes")
    )


def note_usage(t: dict[str, DataFrame]) -> DataFrame:
    links = t["NotePerson"].groupBy("note_id").agg(F.count(F.lit(1)).alias("persons"))
    return t["Note"].join(links, "note_id", "left").select(
        "note_id", "note_start", F.char_length("note").alias("note_length"), F.coalesce("persons", F.lit(0)).cast("long").alias("persons")
    )


def frequent_note_texts(t: dict[str, DataFrame], top: int = 20) -> DataFrame:
    """The ``top`` notes attached to most people (a top-k report: the limit is the feature)."""
    ranked = note_usage(t).orderBy(F.col("persons").desc(), F.col("note_id").asc()).limit(top)
    w = Window.orderBy(F.col("persons").desc(), F.col("note_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "note_id", "note_start", "persons")


def email_domain_counts(t: dict[str, DataFrame]) -> DataFrame:
    email = F.col("email_address")
    domain = F.when(email.contains("@"), F.lower(F.rtrim(F.substring_index(email, "@", -1))))
    return t["EmailAddress"].groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("addresses"), F.countDistinct("person_id").alias("persons")
    )


def cards_valid_on_date(t: dict[str, DataFrame], as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    day = F.lit(as_of)
    return t["CreditCard"].where((F.col("valid_from") <= day) & (day <= F.col("valid_to"))).select(
        "credit_card_id", "person_id", "valid_to", F.datediff("valid_to", day).cast("int").alias("days_left")
    )


def phone_period_overlaps(t: dict[str, DataFrame], bucket_days: int = 365) -> DataFrame:
    """Overlapping half-open periods of one person's phone number.

    Each overlapping pair is found once, from its later-starting period (ties broken by
    phone id): the earlier one is still active at that start.  Periods are spread over the
    fixed time buckets they cover, and a later-starting period meets only the periods active
    in the bucket of its own start.  A person with very many periods of one number thus costs
    the periods alive at the same time, not every pair of them.
    """
    p = t["Phone"].where(F.col("start_date").isNotNull() & F.col("dialling_number").isNotNull()).select(
        "phone_id", "person_id", match_key("dialling_number").alias("_k"), "start_date", "end_date"
    )
    far = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz")
    last_start = p.agg(F.max("start_date")).first()[0]
    cap = F.lit(last_start).cast("timestamp_ntz") if last_start is not None else F.col("start_date")

    def bucket(c: Column) -> Column:
        return F.floor(F.datediff(F.to_date(c), F.lit(dt.date(1900, 1, 1))) / bucket_days).cast("long")

    first_bucket = bucket(F.col("start_date"))
    last_bucket = F.greatest(first_bucket, bucket(F.least(F.coalesce(F.col("end_date"), far), cap)))
    active = p.select(
        "person_id", "_k", F.explode(F.sequence(first_bucket, last_bucket)).alias("_bucket"),
        F.col("phone_id").alias("q_id"), F.col("start_date").alias("q_start"), F.col("end_date").alias("q_end"),
    )
    later = p.withColumn("_bucket", first_bucket)
    q_end = F.coalesce(F.col("q_end"), far)
    p_end = F.coalesce(F.col("end_date"), far)
    earlier = (F.col("q_start") < F.col("start_date")) | (
        (F.col("q_start") == F.col("start_date")) & (F.col("q_id") < F.col("phone_id"))
    )
    pairs = later.join(active, ["person_id", "_k", "_bucket"]).where(
        earlier & (F.col("start_date") < q_end) & (F.col("q_start") < p_end)
    )
    end = F.when(F.col("end_date").isNull(), F.col("q_end")).when(F.col("q_end").isNull(), F.col("end_date")).otherwise(
        F.least("end_date", "q_end")
    )
    return pairs.select(
        F.least("phone_id", "q_id").alias("phone_id_a"),
        F.greatest("phone_id", "q_id").alias("phone_id_b"),
        "person_id",
        F.col("start_date").alias("overlap_start"),
        end.alias("overlap_end"),
    )


def approx_distinct_persons_by_county(t: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct people per county in one HyperLogLog++ pass (1% relative deviation)."""
    joined = t["Abode"].select("person_id", "address_id").join(t["Address"].select("address_id", "county"), "address_id")
    return joined.groupBy(match_key("county").alias("_k")).agg(
        F.min("county").alias("county"), F.approx_count_distinct("person_id", rsd=0.01).cast("double").alias("persons_estimate")
    ).drop("_k")


def note_length_quantiles(accepted: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    lengths = D.note_elements(accepted).where(F.col("text").isNotNull()).select(F.char_length("text").alias("n"))
    est = lengths.agg(F.percentile_approx("n", list(qs), 100000).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_q").alias("v"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double").alias("q"), F.col("v").cast("double").alias("length_estimate"))


def _iso(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss")


def person_json_export(t: dict[str, DataFrame]) -> DataFrame:
    """One nested JSON document per stored person, rebuilt from the ten tables.

    Each child table is grouped by person once; the groups hold one person's rows, so each
    document stays bounded.  Keys follow the delivered documents.
    """
    abode_dates = t["Abode"].join(t["Address"].select("address_id", "full_address", "county"), "address_id", "left")
    addresses = (
        abode_dates.groupBy("person_id", "address_id", "type_of_address", "full_address", "county")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(_iso("start_date").alias("Moved In"), _iso("end_date").alias("Moved Out")))
            ).alias("Dates")
        )
        .groupBy("person_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("address_id").alias("_id"),
                        F.col("type_of_address").alias("type"),
                        F.col("full_address").alias("Full Address"),
                        F.col("county").alias("County"),
                        "Dates",
                    )
                )
            ).alias("Addresses")
        )
    )
    cards = t["CreditCard"].groupBy("person_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("credit_card_id").alias("_id"),
                    F.col("card_number").alias("CardNumber"),
                    F.col("valid_from").cast("string").alias("ValidFrom"),
                    F.col("valid_to").cast("string").alias("ValidTo"),
                    F.col("cvc").alias("CVC"),
                )
            )
        ).alias("Cards")
    )
    emails = t["EmailAddress"].groupBy("person_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("email_id").alias("_id"),
                    F.col("email_address").alias("EmailAddress"),
                    F.col("start_date").cast("string").alias("StartDate"),
                    F.col("end_date").cast("string").alias("EndDate"),
                )
            )
        ).alias("EmailAddresses")
    )
    notes = (
        t["NotePerson"]
        .join(t["Note"].select("note_id", "note"), "note_id", "left")
        .groupBy("person_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("note_id").alias("_id"), F.col("note").alias("Text")))).alias("Notes"))
    )
    phones = (
        t["Phone"]
        .groupBy("person_id", "type_of_phone", "dialling_number")
        .agg(
            F.min("phone_id").alias("_id"),
            F.sort_array(
                F.collect_list(
                    F.struct(F.to_date("start_date").cast("string").alias("From"), F.to_date("end_date").cast("string").alias("To"))
                )
            ).alias("Dates"),
        )
        .groupBy("person_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("_id", F.col("type_of_phone").alias("TypeOfPhone"), F.col("dialling_number").alias("DiallingNumber"), "Dates"))
            ).alias("Phones")
        )
    )
    person = t["Person"]
    joined = (
        person.join(addresses, "person_id", "left")
        .join(cards, "person_id", "left")
        .join(emails, "person_id", "left")
        .join(notes, "person_id", "left")
        .join(phones, "person_id", "left")
    )

    def strip_ids(c: str) -> F.Column:
        return F.transform(F.col(c), lambda x: x.dropFields("_id"))

    doc = F.struct(
        F.col("full_name").alias("Full Name"),
        F.struct(
            F.col("title").alias("Title"),
            F.col("first_name").alias("First Name"),
            F.col("middle_name").alias("Middle Name"),
            F.col("last_name").alias("Last Name"),
            F.col("suffix").alias("Suffix"),
        ).alias("Name"),
        strip_ids("Addresses").alias("Addresses"),
        strip_ids("Cards").alias("Cards"),
        strip_ids("EmailAddresses").alias("EmailAddresses"),
        strip_ids("Notes").alias("Notes"),
        strip_ids("Phones").alias("Phones"),
    )
    return joined.select("person_id", F.to_json(doc).alias("document"))


# Reference SQL (DuckDB dialect, input tables as views named after them) stating what the
# delivery reports return; tests compare the Spark jobs with them.

DUPLICATE_DELIVERIES_SQL = """
SELECT doc_row_id, count(*) AS copies, min(file_name) AS file_name, min(position) AS position,
       min(batch_no) AS batch_no
FROM customer_docs
GROUP BY doc_row_id
HAVING count(*) > 1
"""

LATE_DOCUMENTS_SQL = """
WITH d AS (SELECT DISTINCT doc_row_id, batch_no, sent_at FROM customer_docs),
s AS (SELECT *, TIMESTAMP '2026-01-05 00:00:00' + to_days(7 * (batch_no - 1)) AS batch_start FROM d)
SELECT doc_row_id, batch_no, sent_at,
       CAST((epoch_us(batch_start) - epoch_us(sent_at) + 604799999999) // 604800000000 AS INTEGER) AS weeks_late
FROM s
WHERE sent_at < batch_start
"""

ACCOUNT_REGISTRY_SQL = """
WITH d AS (
  SELECT DISTINCT doc_row_id, batch_no, account_ref, sent_at FROM customer_docs WHERE account_ref IS NOT NULL
),
a AS (
  SELECT account_ref, min(sent_at) AS first_seen, max(sent_at) AS last_seen,
         count(DISTINCT doc_row_id) AS documents, count(DISTINCT batch_no) AS batches
  FROM d GROUP BY account_ref
)
SELECT account_ref, row_number() OVER (ORDER BY first_seen, account_ref) AS account_id,
       first_seen, last_seen, documents, batches
FROM a
"""
