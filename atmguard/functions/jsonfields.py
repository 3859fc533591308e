"""Typed views of JSON members read by ``from_json``, as text or as variants.

Each helper returns a column that is null when the value does not have the wanted shape, so
the decoders can build their reject reasons from ``isNull`` tests alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# Excludes NaN, Infinity, thousands separators, currency signs and empty text.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A UUID written as 8-4-4-4-12 hexadecimal digits, in either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_json_string(v: Column) -> Column:
    """True when the variant holds a JSON string (not a number, null, object or array)."""
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def as_text(v: Column) -> Column:
    """The value rendered as text: strings as they are, numbers in canonical form, null for
    JSON null or a missing field."""
    return F.try_variant_get(v, "$", "string")


def string_value(v: Column) -> Column:
    """The string held by the variant, or null if it holds anything else."""
    return F.when(is_json_string(v), as_text(v))


def number_text(text: Column) -> Column:
    """``text`` if it spells a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text)


def is_finite(d: Column) -> Column:
    """True for a finite double, false or null for any other and for null."""
    return ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))


# Text that a JSON number, boolean, object or array could also have produced.
_NOT_ONLY_STRING_PATTERN = r"(?s)^(-?[0-9].*|true|false|[\[{].*)\z"


def string_member(payload: Column, text: Column, name: str) -> Column:
    """``text``, the text read for member ``name`` of a JSON object, if the member was a JSON
    string; null if it was a number, boolean, object, array or null.

    Most strings cannot be mistaken for another JSON value and are accepted as read; only the
    rest read the member again as a variant to learn its type, so the extra parse is paid on
    few rows.
    """
    retyped = F.from_json(payload, f"`{name}` variant")[name]
    return F.when(~text.rlike(_NOT_ONLY_STRING_PATTERN), text).when(is_json_string(retyped), text)


def field(v: Column, name: str) -> Column:
    """Member ``name`` of a JSON object held as a variant; null if absent or if ``v`` is not
    an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _elements(payload: Column, rest: str) -> Column:
    """How many elements the array ``[payload rest]`` has; 0 if it is none."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit(f"{rest}]"))), F.lit(0))


# Opens with a brace and ends with the second closing one.
_TWO_CLOSED_PATTERN = r"^\{[^}]*+\}[^}]*+\}\z"

# Stands in braces, but for white space around it.
_IN_BRACES_PATTERN = r"(?s)^[ \t\r\n]*+\{.*\}[ \t\r\n]*\z"


def is_one_object(payload: Column, corrupt: Column, member: Column | None = None) -> Column:
    """The payload is one JSON object: it parsed, its text, without surrounding whitespace,
    opens with ``{`` and closes with ``}``, and nothing else stands beside it.

    The parser stops after the first object, so the payload is also read as the only element of an array, and
    as the first of two. A payload that closes the array itself hides the second one.

    ``member`` is an object that was read inside the first one, or null. Both close within the first one, so if the
    payload ends with its second closing brace, it ends there, and these two reads are saved."""
    one = payload.rlike(_IN_BRACES_PATTERN) & (_elements(payload, "") == 1) & (_elements(payload, ",0") == 2)
    if member is not None:
        one = (member.isNotNull() & payload.rlike(_TWO_CLOSED_PATTERN)) | one
    return payload.isNotNull() & corrupt.isNull() & one
