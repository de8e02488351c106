"""Typed access to JSON payload fields decoded as VARIANT.

A payload is decoded once with ``from_json`` into VARIANT-typed fields, which
keeps each field's JSON type.  These helpers turn a field into a typed column
only when its JSON type is the expected one, so the number 123 is not taken as
the sensor id "123" and the text "true" is not a boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.schemas import CORRUPT_COLUMN, PAYLOAD_SCHEMA

# A number written as text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def decode_payload(text: Column) -> Column:
    """Parse payload text into a struct of VARIANT fields plus a corrupt-record
    column.  Bare NaN and Infinity tokens are accepted as numbers."""
    return F.from_json(
        text,
        PAYLOAD_SCHEMA,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_COLUMN,
            "allowNonNumericNumbers": "true",
        },
    )


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed as a JSON object."""
    return text.isNotNull() & parsed.isNotNull() & parsed[CORRUPT_COLUMN].isNull()


def json_type(v: Column) -> Column:
    """Variant type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID
    (JSON null), OBJECT<...>, ARRAY<...>; null when the key is absent."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return t.startswith("DECIMAL") | t.isin(*_NUMERIC_TYPES)


def json_number(v: Column) -> Column:
    """A JSON number as DOUBLE; null for anything else, also for numbers as text."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def is_json_present(v: Column) -> Column:
    """Key present with a non-null value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def string_field(v: Column) -> Column:
    """The JSON string, escapes resolved; null for any other JSON type."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def boolean_field(v: Column) -> Column:
    """The JSON boolean; null for anything else, including text 'true'."""
    return F.when(json_type(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def number_field(v: Column) -> Column:
    """A JSON number as DOUBLE (NaN kept), or text holding a plain decimal number;
    null otherwise."""
    text = F.variant_get(v, "$", "string")
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double")).when(
        (json_type(v) == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast("double")
    )


def is_json_true(v: Column) -> Column:
    """True only for JSON true; never null."""
    return F.coalesce(boolean_field(v), F.lit(False))
