"""JSON parsing and extraction on Spark's Variant type.

A document is parsed once with ``try_parse_json`` (malformed text gives NULL), and values are
then read by path.  Keys are case-sensitive and may hold spaces; they are addressed with the
bracket form ``$['Full Name']``.  Objects are read into structs of text fields so that no
value is guessed: every leaf stays text until a typed conversion with ``try_`` semantics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shredlake.functions.text import col_of

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_INT_TEXT_RE = r"^-?[0-9]+\z"
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _framed(text: Column, mark: Column) -> Column:
    """A text in an array, followed by a number made from it.

    Spark's parsers stop after the first whole value and ignore what follows.  Here that number
    follows, so it is found in its place only if the text is one value and nothing more.
    """
    return F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]"))


def _only(framed: Column, pick: Callable[[Column], Column]) -> Column:
    """``pick`` of a parsed frame, which is named once so that it is parsed once."""
    return F.get(F.transform(F.array(framed), pick), F.lit(0))


def parse(c: Column | str) -> Column:
    """Variant of a JSON text; NULL when the text is not one valid JSON value.

    Text behind the value makes it invalid, and so does an object with a repeated key.
    """
    text = col_of(c)
    mark = F.xxhash64(text)
    whole = lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant"))
    return _only(F.try_parse_json(_framed(text, mark.cast("string"))), whole)


def key_path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def get(v: Column, key: str | None = None, type_: str = "variant") -> Column:
    """Value under ``key`` (or the value itself) converted to ``type_``; NULL if absent or not convertible."""
    return F.try_variant_get(v, "$" if key is None else key_path(key), type_)


def kind(v: Column) -> Column:
    """Type name of a variant value (OBJECT, ARRAY, STRING, BIGINT, ... or VOID for JSON null)."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    """True for a JSON object.  Casting to a one-field struct looks up a single key instead
    of copying every field, and only objects cast to structs."""
    return get(v, None, "struct<`_o`:variant>").isNotNull()


def is_array(v: Column) -> Column:
    return get(v, None, "array<variant>").isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def opens_object(c: Column | str) -> Column:
    """True when a text opens with a brace; such a text that parses is one JSON object."""
    return col_of(c).rlike(r"^\s*\{")


def elements(v: Column) -> Column:
    """Elements of a JSON array as variants; NULL when the value is not an array."""
    return get(v, None, "array<variant>")


def parse_array(c: Column | str) -> Column:
    """Elements of a text that is a JSON array, each parsed into a variant of its own; else NULL.

    A variant's size is limited, so this also reads arrays that are too large for a single one.
    Text behind the array gives NULL.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = col_of(c)
    mark = F.xxhash64(text)
    array = _framed(text, F.concat(F.lit("["), mark.cast("string"), F.lit("]")))
    found = lambda v: F.try_variant_get(F.get(F.get(v, F.lit(1)), F.lit(0)), "$", "bigint")
    return _only(F.from_json(array, "array<array<variant>>", strict), lambda v: F.when(found(v) == mark, F.get(v, F.lit(0))))


def fragment(v: Column) -> Column:
    """JSON text of an object or array value; NULL for absent, null and scalar values."""
    nested = F.filter(F.array(F.to_json(v)), lambda text: F.substring(text, 1, 1).isin("{", "["))
    return F.get(nested, F.lit(0))


def element_text(v: Column) -> Column:
    """JSON text of any value, ``null`` for a JSON or SQL null."""
    return F.coalesce(F.to_json(v), F.lit("null"))


def struct_type(fields: list[str], variant_fields: tuple[str, ...] = ()) -> str:
    parts = [f"`{f}`:{'variant' if f in variant_fields else 'string'}" for f in fields]
    return "struct<" + ",".join(parts) + ">"


def as_struct(v: Column, fields: list[str], variant_fields: tuple[str, ...] = ()) -> Column:
    """An object read into a struct of text fields; NULL when the value is not an object.

    Strings come back as they are, numbers and booleans as their JSON text, nested values
    as JSON text unless listed in ``variant_fields``.
    """
    return get(v, None, struct_type(fields, variant_fields))


def entries(v: Column) -> Column:
    """A value that is an object or an array of objects, as an array of object variants.

    A lone object counts as one entry; non-object array elements are skipped; anything
    else gives an empty array.
    """
    arr = elements(v)
    return (
        F.when(arr.isNotNull(), F.filter(arr, lambda e: is_object(e)))
        .when(is_object(v), F.array(v))
        .otherwise(F.array().cast("array<variant>"))
    )


def as_int(v: Column) -> Column:
    """A JSON integer, or a string of an optional minus sign and digits; NULL otherwise."""
    k = kind(v)
    text = get(v, None, "string")
    return (
        F.when(k.isin(*_INTEGER_KINDS), get(v, None, "int"))
        .when((k == "STRING") & text.rlike(_INT_TEXT_RE), text.try_cast("int"))
    )


def is_date_text(c: Column) -> Column:
    return c.rlike(_DATE_RE) & c.try_cast("date").isNotNull()


def to_date_strict(c: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else NULL."""
    return F.when(c.rlike(_DATE_RE), c.try_cast("date"))


def is_datetime_text(c: Column) -> Column:
    return c.rlike(_DATETIME_RE) & to_datetime_strict(c).isNotNull()


def to_datetime_strict(c: Column) -> Column:
    """YYYY-MM-DD (midnight) or YYYY-MM-DDTHH:MM:SS as timestamp_ntz, else NULL."""
    return F.when(c.rlike(_DATETIME_RE), c.try_cast("timestamp_ntz"))


def date_as_midnight(c: Column) -> Column:
    """A YYYY-MM-DD date as a midnight timestamp_ntz, else NULL."""
    return to_date_strict(c).cast("timestamp_ntz")
