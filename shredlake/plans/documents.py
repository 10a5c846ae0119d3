"""Customer documents: delivery, numbering, parsing, validation and staging.

A delivered row carries one JSON document.  Rows delivered twice (same ``doc_row_id``) count
once.  Every distinct row gets a zero-based ``document_id`` in the order (batch_no, file_name,
position); later loads use it as the person id.  Each document is parsed once into a Variant
and read into typed arrays of structs, from which validation, staging and every table load
are derived without parsing again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredlake.functions import json as J
from shredlake.functions.text import cut, match_key, stored_length
from shredlake.operators.keys import assign_ids
from shredlake.workspace import freeze

# Keys of a customer document and of its nested objects (case-sensitive, as delivered).
NAME_FIELDS = ["Title", "First Name", "Middle Name", "Last Name", "Suffix"]
ADDRESS_FIELDS = ["type", "Full Address", "County", "Dates"]
ADDRESS_DATE_FIELDS = ["Moved In", "Moved Out"]
CARD_FIELDS = ["CardNumber", "ValidFrom", "ValidTo", "CVC"]
EMAIL_FIELDS = ["EmailAddress", "StartDate", "EndDate"]
NOTE_FIELDS = ["Text", "Date"]
PHONE_FIELDS = ["TypeOfPhone", "DiallingNumber", "Dates"]
PHONE_DATE_FIELDS = ["From", "To"]

# Document arrays and the staging column holding each as a JSON fragment.
ARRAY_COLUMNS = {
    "Addresses": "addresses_json",
    "Cards": "cards_json",
    "EmailAddresses": "emails_json",
    "Notes": "notes_json",
    "Phones": "phones_json",
}

# Widths applied when values are extracted (characters).
FULL_NAME_WIDTH = 30
NAME_WIDTHS = {"Title": 8, "First Name": 40, "Middle Name": 40, "Last Name": 40, "Suffix": 10}
ADDRESS_TYPE_WIDTH = 8
FULL_ADDRESS_WIDTH = 200
COUNTY_EXTRACT_WIDTH = 40
COUNTY_WIDTH = 30
CARD_NUMBER_WIDTH = 20
CVC_WIDTH = 3
EMAIL_WIDTH = 40
NOTE_WIDTH = 4000
NOTE_START_WIDTH = 850
PHONE_TYPE_WIDTH = 40
DIALLING_WIDTH = 20


def deliveries(customer_docs: DataFrame) -> DataFrame:
    """Distinct delivered rows: a doc_row_id delivered more than once counts once."""
    return customer_docs.dropDuplicates(["doc_row_id"])


def number_documents(
    rows: DataFrame,
    order_by: list[str] | None = None,
    first_id: int = 0,
    hold: Callable[[DataFrame], DataFrame] = freeze,
    copies: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``document_id``: ``first_id`` plus the zero-based rank of each row in
    (batch_no, file_name, position).  ``hold`` materialises the rows and ``copies`` keeps
    those delivered more than once, as in ``assign_ids``."""
    order = order_by or ["batch_no", "file_name", "position", "doc_row_id"]
    return assign_ids(rows, order, "document_id", start_after=first_id - 1, num_partitions=num_partitions, hold=hold, copies=copies)


def _array_of(v: Column, key: str, fields: list[str], variant_fields: tuple[str, ...] = ()) -> Column:
    """Elements of the array under ``key`` as structs with their zero-based ``idx``.

    Non-object elements keep their position with a NULL ``obj``; a value that is not an
    array gives an empty array.
    """
    arr = J.elements(J.get(v, key))
    return F.coalesce(
        F.transform(arr, lambda e, i: F.struct(i.alias("idx"), J.as_struct(e, fields, variant_fields).alias("obj"))),
        F.array().cast(f"array<struct<idx:int,obj:{J.struct_type(fields, variant_fields)}>>"),
    )


def _dates_of(dates: Column, fields: list[str]) -> Column:
    return F.transform(J.entries(dates), lambda d, i: F.struct(i.alias("idx"), J.as_struct(d, fields).alias("obj")))


def typed_documents(numbered: DataFrame) -> DataFrame:
    """Parse each row's ``doc`` once and read its parts into typed columns, which replace it.

    Adds ``v`` (the parsed document, NULL unless it is one JSON object), ``name`` and
    ``name_is_object``, ``full_name_value`` and one array of ``{idx, obj}`` per document array;
    address and phone structs also carry their date ``entries``.
    """
    v = F.when(J.opens_object("doc"), J.parse("doc"))
    parsed = numbered.withColumn("v", v)
    name_v = J.get(F.col("v"), "Name")
    full = J.get(F.col("v"), "Full Name")
    addresses = F.transform(
        _array_of(F.col("v"), "Addresses", ADDRESS_FIELDS, ("Dates",)),
        lambda a: F.struct(
            a["idx"].alias("idx"),
            a["obj"].alias("obj"),
            _dates_of(a["obj"]["Dates"], ADDRESS_DATE_FIELDS).alias("entries"),
        ),
    )
    phones = F.transform(
        _array_of(F.col("v"), "Phones", PHONE_FIELDS, ("Dates",)),
        lambda p: F.struct(
            p["idx"].alias("idx"),
            p["obj"].alias("obj"),
            _dates_of(p["obj"]["Dates"], PHONE_DATE_FIELDS).alias("entries"),
        ),
    )
    return parsed.select(
        *[c for c in numbered.columns if c != "doc"],
        "v",
        J.is_object(name_v).alias("name_is_object"),
        J.as_struct(name_v, NAME_FIELDS).alias("name"),
        J.get(full, None, "string").alias("full_name_value"),
        (J.kind(full) == "STRING").alias("full_name_is_string"),
        addresses.alias("addresses"),
        _array_of(F.col("v"), "Cards", CARD_FIELDS).alias("cards"),
        _array_of(F.col("v"), "EmailAddresses", EMAIL_FIELDS).alias("emails"),
        _array_of(F.col("v"), "Notes", NOTE_FIELDS).alias("notes"),
        phones.alias("phones"),
    )


def _bad_date(c: Column) -> Column:
    return c.isNotNull() & ~F.coalesce(J.is_date_text(c), F.lit(False))


def _bad_datetime(c: Column) -> Column:
    return c.isNotNull() & ~F.coalesce(J.is_datetime_text(c), F.lit(False))


def _any(arr: str | Column, pred) -> Column:
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def rejection_reason() -> Column:
    """Why a typed document cannot be loaded, or NULL when it is accepted."""
    name = F.col("name")

    def dated(a: Column) -> Column:
        return F.size(a["entries"]) > 0

    def address_bad(a: Column) -> Column:
        obj = a["obj"]
        return dated(a) & (
            obj["type"].isNull()
            | obj["Full Address"].isNull()
            | obj["County"].isNull()
            | (stored_length(obj["County"]) > COUNTY_WIDTH)
            | F.exists(a["entries"], lambda d: d["obj"]["Moved In"].isNull())
        )

    def address_dates_bad(a: Column) -> Column:
        return F.exists(a["entries"], lambda d: _bad_datetime(d["obj"]["Moved In"]) | _bad_datetime(d["obj"]["Moved Out"]))

    def card_missing(c: Column) -> Column:
        obj = c["obj"]
        return obj.isNotNull() & (obj["CardNumber"].isNull() | obj["ValidFrom"].isNull() | obj["ValidTo"].isNull() | obj["CVC"].isNull())

    def card_dates(c: Column) -> Column:
        return _bad_date(c["obj"]["ValidFrom"]) | _bad_date(c["obj"]["ValidTo"])

    def email_missing(e: Column) -> Column:
        return e["obj"].isNotNull() & (e["obj"]["EmailAddress"].isNull() | e["obj"]["StartDate"].isNull())

    def email_dates(e: Column) -> Column:
        return _bad_date(e["obj"]["StartDate"]) | _bad_date(e["obj"]["EndDate"])

    def note_long(n: Column) -> Column:
        return stored_length(n["obj"]["Text"]) > NOTE_WIDTH

    def note_date(n: Column) -> Column:
        return _bad_datetime(n["obj"]["Date"])

    def phone_dates(p: Column) -> Column:
        return F.exists(p["entries"], lambda d: _bad_date(d["obj"]["From"]) | _bad_date(d["obj"]["To"]))

    card_keys = F.transform(
        F.filter("cards", lambda c: c["obj"].isNotNull()),
        lambda c: F.struct(match_key(cut(c["obj"]["CardNumber"], CARD_NUMBER_WIDTH)).alias("k")),
    )
    repeated_card = F.size(card_keys) > F.size(F.array_distinct(card_keys))

    reasons = [
        (~F.coalesce(F.col("full_name_is_string"), F.lit(False)), "Full Name missing or not a string"),
        (~F.col("name_is_object"), "Name is not an object"),
        (F.col("name_is_object") & (name["First Name"].isNull() | name["Last Name"].isNull()), "First Name or Last Name missing"),
        (_any("addresses", address_bad), "dated address lacks type, Full Address, County or Moved In, or County too long"),
        (_any("addresses", address_dates_bad), "address date is not a valid datetime"),
        (_any("cards", card_missing), "card lacks a field"),
        (_any("cards", card_dates), "card date is not a valid date"),
        (repeated_card, "card number listed twice"),
        (_any("emails", email_missing), "email lacks EmailAddress or StartDate"),
        (_any("emails", email_dates), "email date is not a valid date"),
        (_any("notes", note_long), "note text over 4000 characters"),
        (_any("notes", note_date), "note date is not a valid datetime"),
        (_any("phones", phone_dates), "phone date is not a valid date"),
    ]
    listed = F.concat_ws("; ", *[F.when(cond, F.lit(text)) for cond, text in reasons])
    return F.when(F.col("v").isNull(), F.lit("not a JSON object")).otherwise(F.when(listed != "", listed))


def judge(typed: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for accepted documents, else why the load rejects them."""
    return typed.withColumn("reason", rejection_reason())


def quarantine(judged: DataFrame, key: str = "doc_row_id") -> DataFrame:
    """Rejected documents with their reason, one row per document."""
    cols = [c for c in dict.fromkeys([*key.split(","), "file_name", "position"])]
    return judged.where(F.col("reason").isNotNull()).select(*cols, "reason")


def rejected(typed: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the reason of each typed document that the load rejects.

    The reason is tested inside the row: Spark would move a filter on it below the parsing, and
    parse a document anew for every value that the reason looks at.
    """
    row = F.array(F.struct(*keep, rejection_reason().alias("reason")))
    return typed.select(F.inline(F.filter(row, lambda r: r["reason"].isNotNull())))


def accepted(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull())


def parsed_objects(typed: DataFrame) -> DataFrame:
    """Documents whose text parses as one JSON object, accepted or not."""
    return typed.where(F.col("v").isNotNull())


def staging_rows(docs: DataFrame, key: str = "doc_row_id") -> DataFrame:
    """The staging table: one row per document with its nested parts as JSON fragments.

    ``key`` names the delivery column(s) kept beside document_id (comma-separated).
    """
    v = F.col("v")
    return docs.select(
        *dict.fromkeys(["document_id", *key.split(",")]),
        cut(F.col("full_name_value"), FULL_NAME_WIDTH).alias("full_name"),
        J.fragment(J.get(v, "Name")).alias("name_json"),
        *[J.fragment(J.get(v, key)).alias(col) for key, col in ARRAY_COLUMNS.items()],
    )


# ---- element frames: one row per array element or per dated entry ----
# ``keep`` names extra document columns carried onto every element row.


def address_elements(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per object element of ``Addresses``, with its date entries."""
    keep = list(keep)
    return docs.select("document_id", *keep, F.inline("addresses")).where(F.col("obj").isNotNull()).select(
        "document_id",
        *keep,
        F.col("idx").alias("address_index"),
        F.col("obj.type").alias("type"),
        F.col("obj.`Full Address`").alias("full_address"),
        F.col("obj.County").alias("county"),
        F.col("obj.Dates").alias("dates"),
        "entries",
    )


def dated_address_items(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per date entry of each address: the items the address loads work from."""
    keep = list(keep)
    return address_elements(docs, keep).select(
        "document_id",
        *keep,
        "address_index",
        "type",
        "full_address",
        "county",
        F.inline("entries"),
    ).select(
        "document_id",
        *keep,
        "address_index",
        F.col("idx").alias("entry_index"),
        "type",
        "full_address",
        "county",
        F.col("obj.`Moved In`").alias("moved_in"),
        F.col("obj.`Moved Out`").alias("moved_out"),
    )


def dated_addresses(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Address elements whose Dates yield at least one entry."""
    return address_elements(docs, keep).where(F.size("entries") > 0)


def card_elements(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    keep = list(keep)
    return docs.select("document_id", *keep, F.inline("cards")).where(F.col("obj").isNotNull()).select(
        "document_id",
        *keep,
        F.col("idx").alias("card_index"),
        F.col("obj.CardNumber").alias("card_number_raw"),
        F.col("obj.ValidFrom").alias("valid_from_raw"),
        F.col("obj.ValidTo").alias("valid_to_raw"),
        F.col("obj.CVC").alias("cvc_raw"),
    )


def email_elements(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    keep = list(keep)
    return docs.select("document_id", *keep, F.inline("emails")).where(F.col("obj").isNotNull()).select(
        "document_id",
        *keep,
        F.col("idx").alias("email_index"),
        F.col("obj.EmailAddress").alias("email_raw"),
        F.col("obj.StartDate").alias("start_raw"),
        F.col("obj.EndDate").alias("end_raw"),
    )


def note_elements(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    keep = list(keep)
    return docs.select("document_id", *keep, F.inline("notes")).where(F.col("obj").isNotNull()).select(
        "document_id",
        *keep,
        F.col("idx").alias("note_index"),
        F.col("obj.Text").alias("text"),
        F.col("obj.Date").alias("date_raw"),
    )


def phone_elements(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    keep = list(keep)
    return docs.select("document_id", *keep, F.inline("phones")).where(F.col("obj").isNotNull()).select(
        "document_id",
        *keep,
        F.col("idx").alias("phone_index"),
        F.col("obj.TypeOfPhone").alias("type_of_phone"),
        F.col("obj.DiallingNumber").alias("dialling_number"),
        "entries",
    )


def phone_period_items(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per date entry of each phone, untyped phones included."""
    keep = list(keep)
    return phone_elements(docs, keep).select(
        "document_id", *keep, "phone_index", "type_of_phone", "dialling_number", F.inline("entries")
    ).select(
        "document_id",
        *keep,
        "phone_index",
        F.col("idx").alias("period_index"),
        "type_of_phone",
        "dialling_number",
        F.col("obj.From").alias("from_raw"),
        F.col("obj.To").alias("to_raw"),
    )
