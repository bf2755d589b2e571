"""Card-record parsing from JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.binding import let
from vigil.schemas import CARD_DOCUMENT

# Strict JSON: no single quotes, no bare NaN/Infinity, no comments.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# '{' first and '}' last, with nothing around them but JSON white space.
_OBJECT_SHAPE = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*\z"
_INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def one_object(payload: Column, schema: T.StructType) -> Column:
    """``payload`` parsed by ``schema`` when it is one complete object, else null.

    The payload is read as the inside of an array: text after the object makes
    the array invalid, a second object makes it longer than one.
    """
    as_array = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    return F.when(payload.rlike(_OBJECT_SHAPE), let(as_array, lambda a: F.when(F.size(a) == 1, a[0])))


def card_document(payload: Column) -> Column:
    """The card's members as untyped JSON values when the payload is one complete object, else null.

    Members keep their JSON type, so a wrong one can be told from a missing one.
    """
    return one_object(payload, CARD_DOCUMENT)


def json_type(member: Column) -> Column:
    """``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ... of a JSON value; null for a missing one."""
    return F.schema_of_variant(member)


def _names_number(kind: Column) -> Column:
    return F.coalesce(kind.isin(*_INTEGERS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit(False))


def is_number(member: Column) -> Column:
    """True for a JSON number, never null."""
    return let(json_type(member), _names_number)


def text_of(member: Column, payload: Column | None = None, path: str = "$") -> Column:
    """A text member: strings as they are, numbers in canonical form; anything else is null.

    A whole number too long for 64 bits takes its digits from ``path`` in the
    ``payload``, if that is given.
    """
    written = F.lit(None).cast("string") if payload is None else F.get_json_object(payload, path)
    return let(json_type(member), lambda kind: F.when(
        kind.isin("STRING", *_INTEGERS), F.try_variant_get(member, "$", "string")).when(
        _names_number(kind), F.when(written.rlike(r"^-?[0-9]+$"), written).otherwise(
            F.try_variant_get(member, "$", "double").cast("string"))))


def number_of(member: Column) -> Column:
    """A numeric member as double; null for anything but a JSON number."""
    return F.when(is_number(member), F.try_variant_get(member, "$", "double"))


def parse_card(payload: Column) -> Column:
    """Card struct parsed from a payload; null unless it is one complete object.

    Never fails: a wrongly typed member nulls only itself.
    """
    texts = ("currency", "country", "city", "ip", "user", "status")
    return let(card_document(payload), lambda d: F.when(d.isNotNull(), F.struct(
        text_of(d["transaction_id"], payload, "$.transaction_id").alias("transaction_id"), number_of(d["amount"]).alias("amount"),
        *[text_of(d[name], payload, f"$.{name}").alias(name) for name in texts],
        F.struct(text_of(d["geoip"]["location"], payload, "$.geoip.location").alias("location")).alias("geoip"))))
