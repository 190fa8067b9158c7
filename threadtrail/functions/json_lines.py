"""Strict parsing and serialization of JSON Lines records."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from threadtrail.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Numbers that round-trip through the parser with their formatting unchanged.
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE])"
# Input that needs the slow path: nested values, other numbers, invalid escapes or control characters.
_SPECIAL_CASE_PATTERN = (
    r"[:\\\p{Cntrl}](?:(?<=:)\s*+(?:[\[{]|-0|-?\d++[.eE])"
    r'|(?<=\\)(?!["\\/bfnrt]|u\p{XDigit}{4})|(?<=\p{Cntrl}))'
)
# Randomly generated on every run so that it won't collide with the input.
_SENTINEL = uuid.uuid4().hex


def is_blank(line_col: str) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~F.col(line_col).rlike(r"\S")


def _parse_single_object(text: Column, schema: StructType) -> Column:
    """Parse `text` as exactly one JSON object, returning null otherwise.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed as an array element and accepted only if the next element is the appended sentinel.
    """
    array_schema = ArrayType(StructType([*schema, StructField("_end", StringType())]))
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"_end":"{_SENTINEL}"}}]')),
        array_schema,
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda pair: F.when(
            F.get(pair, 1)["_end"] == _SENTINEL, pair[0].dropFields("_end")
        ),
    )


def is_object(line_col: str) -> Column:
    """Check whether a line is exactly one JSON object."""
    return _parse_single_object(
        F.col(line_col), StructType([StructField(_SENTINEL, StringType())])
    ).isNotNull()


def _parse_preserving_number_format(line: Column, schema: StructType) -> Column:
    """Parse a line with numbers that the parser would respell, as 1293862876.0 to 1.293862876E9.

    For the string fields, such numbers travel as marked strings, at whatever depth they stand.
    """
    skip_pattern = rf'(?:"{_STRING_CONTENT}"|[^"\d-]++|{_PLAIN_INTEGER})*+'
    next_number_pattern = rf"\G({skip_pattern})({_NUMBER})(?=\s*+[,\]}}])"
    tagged_line = F.regexp_replace(
        line, next_number_pattern, f'$1"{_SENTINEL}<$2>{_SENTINEL}"'
    )

    def restore_numbers(pair: Column) -> Column:
        typed_record, tagged_record = pair[0], pair[1]
        values = [
            (
                F.regexp_replace(
                    tagged_record[field.name], f'"?{_SENTINEL}<|>{_SENTINEL}"?', ""
                )
                if field.dataType == StringType()
                else typed_record[field.name]
            )
            for field in schema
        ]
        return F.struct(
            *(value.alias(name) for value, name in zip(values, schema.names))
        )

    return let(
        F.transform(
            F.array(line, tagged_line), lambda text: _parse_single_object(text, schema)
        ),
        restore_numbers,
    )


def parse_object(line_col: str, schema: StructType) -> Column:
    """Parse a line's top-level fields into a struct, or return null if it isn't a JSON object.

    String fields accept any value as compact JSON text, with number formatting preserved. For other
    types, a mismatched value sets only that field to null.
    """
    text = F.col(line_col)
    # Validate first: the parser treats a syntax error inside a known field as a field-level error and continues.
    slow_path_result = F.when(
        is_object(line_col), _parse_preserving_number_format(text, schema)
    )
    return F.when(text.rlike(_SPECIAL_CASE_PATTERN), slow_path_result).otherwise(
        _parse_single_object(text, schema)
    )


def explode_fields_with_id(line_col: str, schema: StructType) -> Column:
    """Expand a line's fields into columns, emitting no row unless it is a JSON object with an id.

    Uses a generator because a filter on the parsed id would be pushed below the projection and parse
    every line twice.
    """
    return F.inline(
        F.filter(
            F.array(parse_object(line_col, schema)),
            lambda record: record["id"].isNotNull(),
        )
    )


def _json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("number")
    )


def field_types(line_col: str) -> Column:
    """Return an array of ``(field, json_type)`` for the top-level fields of a JSON object, in order."""
    # Blank out string values first to distinguish "20" from 20 once both are parsed as text.
    key_or_string_pattern = rf'("{_STRING_CONTENT}"\s*:)|("){_STRING_CONTENT}(")'
    masked_line = F.regexp_replace(line_col, key_or_string_pattern, "$1$2$3")
    return F.transform(
        F.map_entries(
            F.from_json(masked_line, "map<string,string>", _STRICT_JSON_OPTIONS)
        ),
        lambda entry: F.struct(
            entry["key"].alias("field"), _json_type(entry["value"]).alias("json_type")
        ),
    )


def to_json_line(*columns: str) -> Column:
    """Serialize the columns as one compact JSON object, omitting null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
