"""Strict JSON parsing that rejects truncated input, trailing content and non-object values.

Spark's JSON parsers stop after the first value and ignore the rest. To detect trailing content, the input is wrapped in
an envelope: an array with a sentinel on each side of the input. It parses to exactly those three elements only if the
input is a single complete value. The sentinels are a hash of the input, so the input cannot spoof them by closing the
array early or injecting a replacement array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def _parse_with_envelope(text: Column, *fields: str) -> Column:
    """Return the parsed envelope in a single-element array, so higher-order functions can reuse one parse."""
    sentinel_json = F.concat(F.lit('{"_mark":"'), _sentinel(text), F.lit('"}'))
    envelope_json = F.concat(
        F.lit('{"_values":['),
        sentinel_json,
        F.lit(","),
        text,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    schema = (
        f"_values array<struct<{', '.join([*fields, '_mark:string'])}>>, _error string"
    )
    return F.array(F.from_json(envelope_json, schema, _STRICT_JSON_OPTIONS))


def _sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _is_valid_parse(envelope: Column, text: Column) -> Column:
    first, value, last = (F.get(envelope["_values"], index) for index in range(3))
    is_complete = (
        (F.size(envelope["_values"]) == 3)
        & (first["_mark"] == last["_mark"])
        & (last["_mark"] == _sentinel(text))
    )
    return F.coalesce(
        envelope["_error"].isNull() & is_complete & value.isNotNull(), F.lit(False)
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. Never returns null."""
    return F.exists(
        _parse_with_envelope(text), lambda envelope: _is_valid_parse(envelope, text)
    )


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``, returning null unless it is exactly one complete JSON object.

    Missing fields and fields with a type mismatch are null. Only malformed or type-mismatched input is parsed more than
    once. The result is a single-row generator expression and must be used at the top level of a ``select``. This
    prevents the optimizer from repeating the parse for every filter on one of its fields.
    """

    def unwrap_envelope(envelope: Column) -> Column:
        value = envelope["_values"][1].dropFields("_mark")
        partial_result = F.from_json(text, f"struct<{fields}>", _STRICT_JSON_OPTIONS)
        return F.when(_is_valid_parse(envelope, text), value).when(
            is_json_object(text), partial_result
        )

    return F.explode(F.transform(_parse_with_envelope(text, fields), unwrap_envelope))


def variant_text(value: Column) -> Column:
    """Extract a string from a variant. Returns null for other JSON types, which a ``string`` field would coerce."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
