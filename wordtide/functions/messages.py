"""JSON post-message codec.

A message value is UTF-8 JSON. Decoding accepts only a JSON object whose post
keys hold null or the declared kind: a string for ``title`` and
``text_content``; an integer token within 64 bits for the five counters; any
number for ``created_utc`` and ``upvote_ratio``; ``true``/``false`` for
``is_video``. Other keys are ignored and missing keys read as null.

Values are parsed once into a VARIANT (``try_parse_json``), which keeps the
JSON kind of every field, so strings sent for numbers are told apart from
numbers and the checks stay inside Spark's JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.schemas import POST, POST_FIELDS

# JSON kinds accepted per field, as VARIANT type names.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_KINDS = {"string": ["STRING"], "bigint": _INTEGER_KINDS, "boolean": ["BOOLEAN"]}

REJECT_REASONS = ["not_utf8", "not_json", "not_object", "wrong_type"]


# Parsing ``[value, SENTINEL]`` instead of ``value`` exposes trailing content,
# which JSON readers otherwise ignore: it breaks the array or adds elements.
_SENTINEL = "~wordtide:end-of-value:7f3a9c~"


def field_kind_ok(v: Column, name: str, spark_type: str) -> Column:
    """Whether a field of a parsed value is missing, null, or of the JSON kind that its type asks for."""
    kind = F.schema_of_variant(F.variant_get(v, f"$[0].{name}", "variant"))
    if spark_type == "double":
        ok = kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        ok = kind.isin(*_KINDS[spark_type])
    # Missing keys (SQL NULL) and JSON null (VOID) are accepted as null.
    return kind.isNull() | (kind == "VOID") | ok


def parse_value(value: Column) -> Column:
    """The message value as a one-element VARIANT array ``[value]``.

    Null when the bytes are not UTF-8, not JSON, or followed by anything
    but whitespace.
    """
    text = value.cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _SENTINEL + '"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(F.is_valid_utf8(text) & whole, wrapped)


def reject_reason(value: Column, parsed: Column) -> Column:
    """First failing check of a message value, or null when it decodes."""
    text = value.cast("string")
    all_kinds_ok = None
    for name in POST_FIELDS:
        ok = field_kind_ok(parsed, name, POST[name].dataType.simpleString())
        all_kinds_ok = ok if all_kinds_ok is None else (all_kinds_ok & ok)
    return (
        F.when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(~text.rlike(r"^[ \t\n\r]*\{"), F.lit("not_object"))
        .when(~all_kinds_ok, F.lit("wrong_type"))
    )


def post_fields(parsed: Column) -> list[Column]:
    """The ten typed post fields read from a parsed value."""
    return [
        F.try_variant_get(parsed, f"$[0].{f.name}", f.dataType.simpleString()).alias(f.name)
        for f in POST.fields
    ]


def encode_post(fields: dict[str, Column]) -> Column:
    """UTF-8 JSON object with exactly the given keys; nulls written as JSON null."""
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"}
    ).cast("binary")
