"""Decoding message payloads and pulling top-level JSON fields out of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_SPACE = " \t\r\n"
_STRICT = {
    "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def decode_payload(value: Column | str) -> Column:
    """Payload bytes read as UTF-8 text; NULL stays NULL, empty stays empty."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object and nothing else.

    Truncated objects, arrays, scalars, empty text and more text after the
    closing brace all give false; NULL gives false.
    """
    return json_fields(text, [], "whole")["whole"]


def json_fields(
    text: Column | str, names: Sequence[str], validity: str | None = None
) -> Column:
    """Struct of the named top-level fields of a JSON object, each as text.

    Field names match case-sensitively. A JSON string gives its unescaped text
    with spaces kept, a number or boolean its JSON text, an object or array its
    compact JSON text, and JSON null or a missing field NULL. When the text is
    not one complete JSON object every field is NULL, even one that appears
    before the point where the text breaks. The payload is parsed once for all
    fields, and malformed input never fails the query. With ``validity`` the
    struct also holds a boolean field of that name, true when the text is one
    complete JSON object (see ``is_json_object``), from the same parse.
    """
    text = F.col(text) if isinstance(text, str) else text
    return fields_of(parsed_object(text, names), text, names, validity)


def parsed_object(text: Column, names: Sequence[str]) -> Column:
    """The parse behind ``json_fields``, for ``fields_of`` to read. Plans that take
    several fields put it in a column of its own first, so that it runs once."""
    schema = ", ".join(f"`{n}` string" for n in names) or "`-` string"
    # In an array, anything after the object would be a second element or an error.
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>", _STRICT)


def fields_of(parsed: Column, text: Column, names: Sequence[str], validity: str | None = None) -> Column:
    """The struct of ``json_fields`` from what ``parsed_object`` made of ``text``."""
    first, bare = F.get(parsed, F.lit(0)), F.trim(text, F.lit(_JSON_SPACE))
    whole = (F.size(parsed) == 1) & first.isNotNull() & bare.startswith("{") & bare.endswith("}")
    fields = [F.when(whole, first[n]).alias(n) for n in names]
    if validity:
        fields.append(F.coalesce(whole, F.lit(False)).alias(validity))
    return F.struct(*fields)


def json_numbers(text: Column | str, names: Sequence[str]) -> Column:
    """Struct of the named top-level fields of a JSON object as doubles, NULL where
    a field is not a JSON number. Tells a number from a string of digits; whether
    the object is complete is for ``json_fields`` to say."""
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(text, ", ".join(f"`{n}` double" for n in names), _STRICT)
