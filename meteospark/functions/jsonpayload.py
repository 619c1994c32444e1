"""Judging raw JSON payloads with Spark's native JSON-to-variant parser.

A payload counts as one JSON value only if nothing but white space surrounds it. The
variant parser stops after the first complete value, so each payload is parsed inside an
array followed by a marker element: trailing text after the document either breaks the
array or displaces the marker, and the payload is refused.

JSON types are read from ``schema_of_variant`` of each member, computed once per member.
Integer literals have the schema BIGINT; literals with a point or exponent (65.0, 1e3)
are DECIMAL or DOUBLE and count as non-integer numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker appended after the payload; written as a JSON escape, it decodes to NUL + text.
_MARKER_JSON = '"\\u0000meteospark-end"'
_MARKER_VALUE = "\u0000meteospark-end"
# JSON white space is exactly space, tab, line feed and carriage return.
_OBJECT_START = r"^[ \t\n\r]*\{"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def accept_repeated_members(df: DataFrame) -> None:
    """A repeated member name is valid JSON; its last value counts. Spark keeps that choice in the
    session, so whatever parses payloads makes it first."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_wrapped(payload: Column | str) -> Column:
    """The payload parsed inside ``[payload, marker]``; see ``unwrap_single_value``."""
    return F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit("," + _MARKER_JSON + "]")))


def unwrap_single_value(wrapped: Column) -> Column:
    """The document of a wrapped parse when the payload was exactly one JSON value."""
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARKER_VALUE)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_single_value(payload: Column | str) -> Column:
    """The payload as a variant when it is exactly one JSON value; otherwise null.

    For use in a single expression; pipelines that reuse the document should project
    ``parse_wrapped`` once and unwrap it in a later projection, so the text is parsed once.
    """
    return unwrap_single_value(parse_wrapped(payload))


def starts_as_object(payload: Column | str) -> Column:
    """Whether the text begins, after JSON white space, with '{'. For a text that is one
    valid JSON value this is the same as being an object, without walking the document."""
    return F.coalesce(_col(payload).rlike(_OBJECT_START), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The member at a JSON path as a variant, or null when absent."""
    return F.try_variant_get(v, path, "variant")


def type_name(v: Column) -> Column:
    """The variant schema of a member (BIGINT, DOUBLE, DECIMAL(p,s), STRING, OBJECT<...>)."""
    return F.schema_of_variant(v)


def is_integer_type(schema: Column) -> Column:
    return F.coalesce(schema == F.lit("BIGINT"), F.lit(False))


def is_number_type(schema: Column) -> Column:
    return F.coalesce((schema == F.lit("BIGINT")) | (schema == F.lit("DOUBLE")) | schema.startswith("DECIMAL"), F.lit(False))


def is_string_type(schema: Column) -> Column:
    return F.coalesce(schema == F.lit("STRING"), F.lit(False))


def is_object_type(schema: Column) -> Column:
    return F.coalesce(schema.startswith("OBJECT"), F.lit(False))


def json_kind(schema: Column) -> Column:
    """The JSON type named by a variant schema: object, array, string, integer, number,
    boolean or null."""
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BIGINT", F.lit("integer"))
        .when(schema.startswith("DECIMAL") | (schema == "DOUBLE"), F.lit("number"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lower(schema))
    )


def top_level_fields(v: Column) -> Column:
    """The members of a JSON object as an array of (field, json_type) structs."""
    members = F.try_variant_get(v, "$", "map<string,variant>")
    return F.transform(
        F.map_entries(members),
        lambda e: F.struct(e["key"].alias("field"), json_kind(F.schema_of_variant(e["value"])).alias("json_type")),
    )
