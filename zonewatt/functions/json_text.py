"""Strict parsing and lossless editing of JSON objects in string columns."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, StructType

from zonewatt.schemas import build_schema

# Schema for any JSON object: string values are unquoted, and other values are kept as JSON text.
MEMBERS_SCHEMA = MapType(StringType(), StringType())

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NAME_AND_COLON = rf"\A\s*+{_STRING}\s*+:"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse a JSON object into the columns `parsed` and `mismatch`, for use in `select`.

    `parsed` is null unless the text is exactly one complete object. A field of the wrong type becomes null
    and sets `mismatch`; the other fields are preserved.

    Returns a single-row generator expression to block predicate pushdown. Spark inlines an ordinary expression
    into every downstream filter that references it, which would parse the text once per condition.
    """

    def unwrap(envelope: Column) -> Column:
        is_corrupt = envelope["fault"].isNotNull()
        parsed = F.when(
            F.when(is_corrupt, is_json_object(text)).otherwise(
                _is_envelope_intact(text)
            ),
            _extract_single_item(envelope),
        )
        return F.struct(parsed.alias("parsed"), is_corrupt.alias("mismatch"))

    return F.inline(F.transform(F.array(_parse_in_envelope(text, schema)), unwrap))


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object, ignoring whitespace; false for null."""
    return F.exists(
        F.array(_parse_in_envelope(text, StructType())),
        lambda envelope: envelope["fault"].isNull()
        & _extract_single_item(envelope).isNotNull()
        & _is_envelope_intact(text),
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with a space.

    Parsing with `MEMBERS_SCHEMA` strips quotes, so the space is needed to distinguish `"1"` from `1`. Escaped
    backslashes and quotes are first converted to Unicode escapes, so that only delimiting quotes remain.
    """
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def unmark_string(marked: Column) -> Column:
    """Remove the leading space that `mark_strings` added to a key or string value."""
    return F.substr(marked, F.lit(2))


def json_kind(marked: Column) -> Column:
    """Return the type of a value parsed from marked JSON. An `int` has no fraction or exponent and fits in 32 bits."""
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(" "), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .when(marked.try_cast("int").isNotNull(), "int")
        .otherwise("number")
    )


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize `fields` as a JSON object, including null values."""
    members = [value.alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def set_fields(text: Column, fields: Mapping[str, Column]) -> Column:
    """Add or replace top-level `fields` in a JSON object, preserving its other members verbatim.

    New members are inserted before the closing brace, and existing members with the same names are removed.
    An object's keys are only checked if its text contains one of the names or an escape that could encode one.
    """
    names = list(fields)
    may_conflict = reduce(
        operator.or_,
        (text.contains(part) for part in ["\\", *(f'"{name}"' for name in names)]),
    )
    other_members = F.array_join(
        F.filter(
            split_members(text),
            lambda member: ~_extract_member_name(member).isin(names),
        ),
        ",",
    )
    has_conflict = may_conflict & F.arrays_overlap(
        F.json_object_keys(text), F.lit(names)
    )
    retained_members = F.when(has_conflict, other_members).otherwise(
        _strip_braces(text)
    )
    return _join_members(
        F.array_remove(
            F.array(retained_members, _strip_braces(to_json_object(fields))), ""
        )
    )


def rewrite_values(text: Column, rewrite: Callable[[Column, Column], Column]) -> Column:
    """Replace each top-level value's JSON text with `rewrite(name, value)`, unless the result is null."""

    def rewrite_member(member: Column) -> Column:
        value = F.btrim(F.regexp_replace(member, _NAME_AND_COLON, ""), F.lit(" \t\r\n"))
        rewritten = F.concat(
            F.regexp_extract(member, _NAME_AND_COLON, 0),
            rewrite(_extract_member_name(member), value),
        )
        return F.coalesce(rewritten, member)

    return _join_members(F.transform(split_members(text), rewrite_member))


def split_members(text: Column) -> Column:
    """Split a valid JSON object into its top-level members, preserving their original text."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        end = state["end"] + F.length(token)
        offsets = F.when(
            (token == ",") & (depth == 0), F.array_append(state["cuts"], end)
        ).otherwise(state["cuts"])
        return F.struct(depth.alias("depth"), end.alias("end"), offsets.alias("cuts"))

    def split_body(body: Column) -> Column:
        def split_at_offsets(offsets: Column) -> Column:
            return F.transform(
                F.slice(offsets, 2, F.size(offsets)),
                lambda end, i: F.substr(body, offsets[i] + 1, end - offsets[i] - 1),
            )

        tokens = F.regexp_extract_all(
            F.concat(body, F.lit(",")), F.lit(rf'(?s){_STRING}|[^"{{}}\[\],]++|.'), 0
        )
        initial_state = F.expr("struct(0 AS depth, 0 AS end, array(0) AS cuts)")
        return F.aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda state: split_at_offsets(state["cuts"]),
        )

    return F.array_remove(
        F.flatten(F.transform(F.array(_strip_braces(text)), split_body)), ""
    )


def _parse_in_envelope(text: Column, schema: StructType | MapType) -> Column:
    """Parse the text inside a wrapper document, because `from_json` ignores content after the first value."""
    envelope_schema = build_schema(
        items=ArrayType(schema), closed=BooleanType(), fault=StringType()
    )
    return F.from_json(
        F.concat(F.lit('{"items":['), text, F.lit('],"closed":true}')),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_envelope_intact(text: Column) -> Column:
    """Check that successfully parsed text did not close the envelope's array prematurely.

    Only text containing `]` can do so. It is reparsed as an object member, where an unmatched `]` is invalid.
    """
    envelope_schema = build_schema(
        item=StructType(), closed=BooleanType(), fault=StringType()
    )
    reparsed = F.from_json(
        F.concat(F.lit('{"item":'), text, F.lit(',"closed":true}')),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )
    return ~text.contains("]") | F.exists(
        F.array(reparsed), lambda envelope: envelope["fault"].isNull()
    )


def _extract_single_item(envelope: Column) -> Column:
    return F.when(
        envelope["closed"] & (F.size(envelope["items"]) == 1),
        F.get(envelope["items"], 0),
    )


def _strip_braces(text: Column) -> Column:
    """Return the text between the outer braces of a JSON object."""
    return F.regexp_extract(text, r"(?s)\{\s*+(.*)\}", 1)


def _extract_member_name(member: Column) -> Column:
    return F.get(F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), 0)


def _join_members(members: Column) -> Column:
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
