"""The normalising load of customer documents into ten keyed tables.

Each ``load_*`` function takes the accepted typed documents, the table as stored (or None
when empty) and a load time, and returns only the rows to insert.  Stored rows are never
changed; new ids continue after the largest stored id.  Matching against stored rows is a
left anti-join on a spelling-insensitive key, so rerunning a load inserts nothing.

Documents may carry a load batch number in column ``_b``.  All batches are then loaded in
one pass with the effect of loading them one after another: a shared key (note start,
type, address) is stored by the first batch that brings it, bridge rows join the entity
rows stored up to their own batch, and ids are numbered in (batch, row order), so they
continue from batch to batch.  New rows keep ``_b`` so each batch can be committed on its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shredlake.functions import json as J
from shredlake.functions.text import cut, match_key, pad_fixed
from shredlake.operators.keys import assign_ids, max_id
from shredlake.plans import documents as D
from shredlake.workspace import growing, stored as store_rows

TABLES = ["Person", "Note", "NotePerson", "AddressType", "Address", "Abode", "CreditCard", "EmailAddress", "PhoneType", "Phone"]

# Columns of each stored table, in order.
COLUMNS = {
    "Person": ["person_id", "title", "first_name", "middle_name", "last_name", "suffix", "full_name", "modified_date"],
    "Note": ["note_id", "note", "note_start", "insertion_date", "modified_date"],
    "NotePerson": ["note_customer_id", "person_id", "note_id", "insertion_date", "modified_date"],
    "AddressType": ["type_of_address", "modified_date"],
    "Address": ["address_id", "full_address", "county", "address_line1", "address_line2", "city", "post_code", "modified_date"],
    "Abode": ["abode_id", "person_id", "address_id", "type_of_address", "start_date", "end_date", "modified_date"],
    "CreditCard": ["credit_card_id", "person_id", "card_number", "valid_from", "valid_to", "cvc", "modified_date"],
    "EmailAddress": ["email_id", "person_id", "email_address", "start_date", "end_date", "modified_date"],
    "PhoneType": ["type_of_phone", "modified_date"],
    "Phone": ["phone_id", "person_id", "type_of_phone", "dialling_number", "start_date", "end_date", "modified_date"],
}

# Types of each stored table's columns.
SCHEMAS = {
    "Person": "person_id bigint, title string, first_name string, middle_name string, last_name string, suffix string, full_name string, modified_date timestamp_ntz",
    "Note": "note_id bigint, note string, note_start string, insertion_date timestamp_ntz, modified_date timestamp_ntz",
    "NotePerson": "note_customer_id bigint, person_id bigint, note_id bigint, insertion_date timestamp_ntz, modified_date timestamp_ntz",
    "AddressType": "type_of_address string, modified_date timestamp_ntz",
    "Address": "address_id bigint, full_address string, county string, address_line1 string, address_line2 string, city string, post_code string, modified_date timestamp_ntz",
    "Abode": "abode_id bigint, person_id bigint, address_id bigint, type_of_address string, start_date timestamp_ntz, end_date timestamp_ntz, modified_date timestamp_ntz",
    "CreditCard": "credit_card_id bigint, person_id bigint, card_number string, valid_from date, valid_to date, cvc string, modified_date timestamp_ntz",
    "EmailAddress": "email_id bigint, person_id bigint, email_address string, start_date date, end_date date, modified_date timestamp_ntz",
    "PhoneType": "type_of_phone string, modified_date timestamp_ntz",
    "Phone": "phone_id bigint, person_id bigint, type_of_phone string, dialling_number string, start_date timestamp_ntz, end_date timestamp_ntz, modified_date timestamp_ntz",
}


def _ts(load_ts: dt.datetime | Column) -> Column:
    """The load time: one value, or an expression of the batch column for per-batch times."""
    return load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp_ntz")


def _anti(rows: DataFrame, stored: DataFrame | None, keys: dict[str, Column], null_safe: bool = False) -> DataFrame:
    """Rows whose key (name -> stored-side expression) matches no stored row."""
    if stored is None:
        return rows
    right = stored.select(*[expr.alias(f"_s_{name}") for name, expr in keys.items()])
    cond = None
    for name in keys:
        left, r = F.col(f"_r_{name}"), right[f"_s_{name}"]
        c = left.eqNullSafe(r) if null_safe else (left == r)
        cond = c if cond is None else cond & c
    tagged = rows
    for name, expr in keys.items():
        tagged = tagged.withColumn(f"_r_{name}", expr)
    return tagged.join(right, cond, "left_anti").drop(*[f"_r_{name}" for name in keys])


BATCH = "_b"
# Lasting person of a document, for loads in which several documents describe one person.
PERSON = "_person"


def with_batch(docs: DataFrame) -> DataFrame:
    """Documents with a load batch column; a single load is batch 0."""
    return docs if BATCH in docs.columns else docs.withColumn(BATCH, F.lit(0))


def _person(docs: DataFrame) -> list[Column]:
    """The person a document's items belong to, and the document itself if persons last."""
    lasting = PERSON in docs.columns
    return [F.col(PERSON if lasting else "document_id").alias("person_id"), *([F.col("document_id").alias("_doc")] if lasting else [])]


def _keep(docs: DataFrame) -> list[str]:
    return [BATCH, *([PERSON] if PERSON in docs.columns else [])]


def _of_first_document(items: DataFrame, key: str) -> DataFrame:
    """Of the items that a lasting person has under one key, those of the first document with it.

    Items of documents that are persons of their own are all kept, as are repeats in a document.
    """
    if "_doc" not in items.columns:
        return items
    same = Window.partitionBy("person_id", match_key(key))
    return items.withColumn("_first", F.min("_doc").over(same)).where(F.col("_doc") == F.col("_first")).drop("_first", "_doc")


def _number(rows: DataFrame, stored: DataFrame | None, id_col: str, order_by: list[str]) -> DataFrame:
    return assign_ids(rows, [BATCH, *order_by], id_col, start_after=max_id(stored, id_col), hold=store_rows)


def _out(new: DataFrame, table: str) -> DataFrame:
    return new.select(*COLUMNS[table], BATCH)


def _union(stored: DataFrame | None, new: DataFrame, table: str) -> DataFrame:
    new = new.select(*COLUMNS[table])
    return new if stored is None else stored.select(*COLUMNS[table]).unionByName(new)


# ---- Person ----


def person_rows(docs: DataFrame) -> DataFrame:
    """One Person candidate per document, name parts cut to their widths.

    A lasting person is described by the first of its documents.
    """
    name = F.col("name")
    parts = {
        "title": cut(name["Title"], D.NAME_WIDTHS["Title"]),
        "first_name": cut(name["First Name"], D.NAME_WIDTHS["First Name"]),
        "middle_name": cut(name["Middle Name"], D.NAME_WIDTHS["Middle Name"]),
        "last_name": cut(name["Last Name"], D.NAME_WIDTHS["Last Name"]),
        "suffix": cut(name["Suffix"], D.NAME_WIDTHS["Suffix"]),
    }
    if PERSON in docs.columns:
        docs = docs.where(F.col("document_id") == F.col(PERSON))
    return with_batch(docs).select(
        F.col("document_id").alias("person_id"),
        *[c.alias(n) for n, c in parts.items()],
        BATCH,
    ).withColumn("full_name", F.concat_ws(" ", "title", "first_name", "middle_name", "last_name", "suffix"))


def load_persons(docs: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New Person rows: unseen person ids only, with the computed full name."""
    rows = person_rows(docs).withColumn("modified_date", _ts(load_ts))
    return _out(_anti(rows, stored, {"person_id": F.col("person_id")}), "Person")


# ---- Note and NotePerson ----


def note_items(docs: DataFrame) -> DataFrame:
    """Note elements with a text: (person_id, text)."""
    docs = with_batch(docs)
    notes = docs.select("document_id", *_keep(docs), F.inline("notes")).where(F.col("obj").isNotNull() & F.col("obj.Text").isNotNull())
    return notes.select(_person(docs)[0], F.col("obj.Text").alias("text"), BATCH)


def load_notes(docs: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New Note rows: one per distinct text whose first 850 characters match no stored note.

    Texts are candidates per batch; of the candidates sharing a start, the earliest batch's
    binary-smallest text is stored.
    """
    texts = note_items(docs).groupBy(BATCH, match_key("text").alias("_k")).agg(F.min("text").alias("note"))
    texts = texts.withColumn("note_start", cut("note", D.NOTE_START_WIDTH)).withColumn("_sk", match_key("note_start"))
    texts = _anti(texts, stored, {"_sk": match_key("note_start")})
    chosen = texts.groupBy("_sk").agg(F.min(F.struct(BATCH, "note")).alias("_c")).select("_c.*")
    ts = _ts(load_ts)
    rows = chosen.select(
        "note", cut("note", D.NOTE_START_WIDTH).alias("note_start"), ts.alias("insertion_date"), ts.alias("modified_date"), BATCH
    )
    return _out(_number(rows, stored, "note_id", ["note"]), "Note")


def note_matches(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Each person's distinct note texts joined to the stored note of equal full text.

    Rows with a NULL ``note_id`` found no stored note of that text.
    """
    items = note_items(docs).groupBy("person_id", BATCH, match_key("text").alias("_k")).agg(F.min("text").alias("text"))
    stored = notes.select(match_key("note").alias("_k"), "note_id")
    return items.join(growing(stored), "_k", "left")


def load_note_links(docs: DataFrame, notes: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New NotePerson rows: distinct (person, note) pairs not yet linked."""
    ids = notes.select(match_key("note").alias("_k"), "note_id")
    items = note_items(docs).select("person_id", BATCH, match_key("text").alias("_k"))
    pairs = items.join(growing(ids), "_k").groupBy("person_id", "note_id").agg(F.min(BATCH).alias(BATCH))
    pairs = _anti(pairs, stored, {"person_id": F.col("person_id"), "note_id": F.col("note_id")})
    ts = _ts(load_ts)
    rows = pairs.select("person_id", "note_id", ts.alias("insertion_date"), ts.alias("modified_date"), BATCH)
    return _out(_number(rows, stored, "note_customer_id", ["person_id", "note_id"]), "NotePerson")


def unlinked_notes(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes neither stored nor linked, with the stored note sharing their first 850 characters."""
    missing = note_matches(docs, notes).where(F.col("note_id").isNull()).drop("note_id")
    starts = notes.select(match_key("note_start").alias("_sk"), F.col("note_id").alias("matched_note_id"))
    return (
        missing.withColumn("_sk", match_key(cut("text", D.NOTE_START_WIDTH)))
        .join(growing(starts), "_sk", "left")
        .select("person_id", F.col("text").alias("note_text"), "matched_note_id")
    )


# ---- AddressType, Address and Abode ----


def address_items(docs: DataFrame) -> DataFrame:
    """Dated address items, one per entry, with the cut values the loads store."""
    items = D.dated_address_items(with_batch(docs), keep=_keep(docs))
    return items.select(
        BATCH,
        *_person(docs),
        "address_index",
        "entry_index",
        cut("type", D.ADDRESS_TYPE_WIDTH).alias("type_of_address"),
        cut("full_address", D.FULL_ADDRESS_WIDTH).alias("full_address"),
        F.col("county"),
        J.to_datetime_strict(F.col("moved_in")).alias("start_date"),
        J.to_datetime_strict(F.col("moved_out")).alias("end_date"),
    )


def load_address_types(docs: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New AddressType rows: distinct types of dated addresses, binary-smallest spelling."""
    types = D.dated_addresses(with_batch(docs), keep=[BATCH]).select(BATCH, cut("type", D.ADDRESS_TYPE_WIDTH).alias("t"))
    distinct = types.where(F.col("t").isNotNull()).groupBy(match_key("t").alias("_k")).agg(F.min(F.struct(BATCH, "t")).alias("_c"))
    distinct = distinct.select("_k", F.col("_c.t").alias("type_of_address"), F.col(f"_c.{BATCH}").alias(BATCH))
    new = _anti(distinct, stored, {"_k": match_key("type_of_address")})
    return _out(new.withColumn("modified_date", _ts(load_ts)), "AddressType")


def load_addresses(docs: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New Address rows: distinct (full address, county) pairs whose full address is not stored."""
    pairs = D.dated_addresses(with_batch(docs), keep=[BATCH]).select(
        BATCH, cut("full_address", D.FULL_ADDRESS_WIDTH).alias("full_address"), F.col("county")
    )
    distinct = pairs.groupBy(BATCH, match_key("full_address").alias("_k"), match_key("county").alias("_c")).agg(
        F.min("full_address").alias("full_address"), F.min("county").alias("county")
    )
    new = _anti(distinct, stored, {"_k": match_key("full_address")})
    # An address is stored by the first batch that brings it, with every county it has there.
    first = new.groupBy("_k").agg(F.min(BATCH).alias("_first"))
    new = new.join(growing(first), "_k").where(F.col(BATCH) == F.col("_first"))
    empty = F.lit(None).cast("string")
    rows = new.select(
        "full_address",
        "county",
        empty.alias("address_line1"),
        empty.alias("address_line2"),
        empty.alias("city"),
        empty.alias("post_code"),
        _ts(load_ts).alias("modified_date"),
        BATCH,
    )
    return _out(_number(rows, stored, "address_id", ["full_address", "county"]), "Address")


def load_abodes(docs: DataFrame, addresses: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New Abode rows: every dated address item joined to each stored address of equal full address."""
    items = _of_first_document(address_items(docs), "full_address").withColumn("_k", match_key("full_address"))
    ids = addresses.select(match_key("full_address").alias("_k"), "address_id")
    joined = items.join(growing(ids), "_k", "inner").select(
        "person_id", "address_id", "type_of_address", "start_date", "end_date", BATCH
    )
    new = _anti(joined, stored, {"person_id": F.col("person_id"), "address_id": F.col("address_id")})
    rows = new.withColumn("modified_date", _ts(load_ts))
    order = ["person_id", "address_id", "type_of_address", "start_date", "end_date"]
    return _out(_number(rows, stored, "abode_id", order), "Abode")


# ---- CreditCard and EmailAddress ----


def card_items(docs: DataFrame) -> DataFrame:
    return D.card_elements(with_batch(docs), keep=_keep(docs)).select(
        BATCH,
        *_person(docs),
        "card_index",
        cut("card_number_raw", D.CARD_NUMBER_WIDTH).alias("card_number"),
        J.to_date_strict(F.col("valid_from_raw")).alias("valid_from"),
        J.to_date_strict(F.col("valid_to_raw")).alias("valid_to"),
        pad_fixed("cvc_raw", D.CVC_WIDTH).alias("cvc"),
    )


def load_cards(docs: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New CreditCard rows: cards not yet stored for their person."""
    items = _of_first_document(card_items(docs), "card_number").drop("card_index").withColumn("modified_date", _ts(load_ts))
    new = _anti(items, stored, {"person_id": F.col("person_id"), "card": match_key("card_number")})
    return _out(_number(new, stored, "credit_card_id", ["person_id", "card_number"]), "CreditCard")


def email_items(docs: DataFrame) -> DataFrame:
    return D.email_elements(with_batch(docs), keep=_keep(docs)).select(
        BATCH,
        *_person(docs),
        cut("email_raw", D.EMAIL_WIDTH).alias("email_address"),
        J.to_date_strict(F.col("start_raw")).alias("start_date"),
        J.to_date_strict(F.col("end_raw")).alias("end_date"),
    )


def load_emails(docs: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New EmailAddress rows: addresses not yet stored for their person; repeats in a batch kept."""
    items = _of_first_document(email_items(docs), "email_address").withColumn("modified_date", _ts(load_ts))
    new = _anti(items, stored, {"person_id": F.col("person_id"), "email": match_key("email_address")})
    order = ["person_id", "email_address", "start_date", "end_date"]
    return _out(_number(new, stored, "email_id", order), "EmailAddress")


# ---- PhoneType and Phone ----


def phone_items(docs: DataFrame) -> DataFrame:
    """Typed and untyped phone periods, one per date entry, with the cut values stored."""
    return D.phone_period_items(with_batch(docs), keep=_keep(docs)).select(
        BATCH,
        *_person(docs),
        "phone_index",
        "period_index",
        cut("type_of_phone", D.PHONE_TYPE_WIDTH).alias("type_of_phone"),
        cut("dialling_number", D.DIALLING_WIDTH).alias("dialling_number"),
        J.date_as_midnight(F.col("from_raw")).alias("start_date"),
        J.date_as_midnight(F.col("to_raw")).alias("end_date"),
    )


def load_phone_types(docs: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New PhoneType rows: distinct types of dated, typed phones."""
    types = (
        D.phone_elements(with_batch(docs), keep=[BATCH])
        .where(F.size("entries") > 0)
        .select(BATCH, cut("type_of_phone", D.PHONE_TYPE_WIDTH).alias("t"))
        .where(F.col("t").isNotNull())
    )
    distinct = types.groupBy(match_key("t").alias("_k")).agg(F.min(F.struct(BATCH, "t")).alias("_c"))
    distinct = distinct.select("_k", F.col("_c.t").alias("type_of_phone"), F.col(f"_c.{BATCH}").alias(BATCH))
    new = _anti(distinct, stored, {"_k": match_key("type_of_phone")})
    return _out(new.withColumn("modified_date", _ts(load_ts)), "PhoneType")


def load_phones(docs: DataFrame, stored: DataFrame | None, load_ts: dt.datetime | Column) -> DataFrame:
    """New Phone rows: periods of typed phones whose number is not stored for the person."""
    typed = phone_items(docs).where(F.col("type_of_phone").isNotNull())
    items = _of_first_document(typed, "dialling_number").drop("phone_index", "period_index")
    items = items.withColumn("modified_date", _ts(load_ts))
    new = _anti(items, stored, {"person_id": F.col("person_id"), "number": match_key("dialling_number")}, null_safe=True)
    order = ["person_id", "dialling_number", "type_of_phone", "start_date", "end_date"]
    return _out(_number(new, stored, "phone_id", order), "Phone")


# ---- the whole load ----


def load_new_rows(docs: DataFrame, stored: dict[str, DataFrame] | None, load_ts: dt.datetime | Column, described: DataFrame | None = None) -> dict[str, DataFrame]:
    """Run every table load; returns only the inserted rows (with ``_b``), written once.

    ``described`` are the documents with their lasting persons, if persons last.  Only tables that
    refer to persons read them, so the others don't pay for finding out whom a document describes.

    ``stored`` maps table names to the tables as stored (missing names are empty).  Bridges
    read their entity tables after that entity's insert.  The independent chains (an entity,
    then its bridge) are started together from driver threads, so their numbering jobs share
    the cluster instead of queueing one after another; ids do not depend on the timing.
    """
    stored = stored or {}
    described = docs if described is None else described

    def whole(table: str, new: DataFrame) -> DataFrame:
        return _union(stored.get(table), new, table)

    def notes() -> dict[str, DataFrame]:
        new = load_notes(docs, stored.get("Note"), load_ts)
        return {"Note": new, "NotePerson": load_note_links(described, whole("Note", new), stored.get("NotePerson"), load_ts)}

    def addresses() -> dict[str, DataFrame]:
        new = load_addresses(docs, stored.get("Address"), load_ts)
        return {"Address": new, "Abode": load_abodes(described, whole("Address", new), stored.get("Abode"), load_ts)}

    def single(table: str, load) -> Callable[[], dict[str, DataFrame]]:
        return lambda: {table: load(described, stored.get(table), load_ts)}

    def unnumbered(table: str, load, docs: DataFrame = docs) -> Callable[[], dict[str, DataFrame]]:
        # Numbering writes the rows of the other tables.
        return lambda: {table: store_rows(load(docs, stored.get(table), load_ts))}

    chains = [
        unnumbered("Person", load_persons, described),
        notes,
        unnumbered("AddressType", load_address_types),
        addresses,
        single("CreditCard", load_cards),
        single("EmailAddress", load_emails),
        unnumbered("PhoneType", load_phone_types),
        single("Phone", load_phones),
    ]
    new_rows: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        for part in pool.map(lambda chain: chain(), chains):
            new_rows.update(part)
    return {t: new_rows[t] for t in TABLES}


def load_all(docs: DataFrame, stored: dict[str, DataFrame] | None, load_ts: dt.datetime | Column) -> dict[str, DataFrame]:
    """The full tables after loading ``docs`` into ``stored``."""
    return with_new_rows(stored, load_new_rows(docs, stored, load_ts))


def with_new_rows(stored: dict[str, DataFrame] | None, new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten tables as stored (missing: empty) with their inserted rows."""
    return {t: _union((stored or {}).get(t), new[t], t) for t in TABLES}
