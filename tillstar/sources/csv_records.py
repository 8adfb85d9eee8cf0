"""Strict parsing and validation of CSV records, with a rejection reason for each invalid record.

Spark's CSV reader is too permissive for financial data: it skips blank lines, rounds excess
decimals, accepts stray quotes and does not enforce required columns. These column expressions
enforce a single strict format instead. Empty fields become null, and whitespace is not trimmed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructType

from tillstar.operators.reshape import computed_once
from tillstar.schema import DATE, BOOLEAN, TIMESTAMP, INTEGER, MONEY, TEXT

Schemas = Mapping[str, StructType]

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Required format for each type. The cast then rejects overflows and dates such as 30 February.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    MONEY: r"-?\d{1,14}(?:\.\d{1,4})?",
    INTEGER: r"-?\d+",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    BOOLEAN: r"(?i:true|false)",
}

# Values that can be validated without a cast: all except 29 February and very long integers.
_FAST_PATH_DATE_PATTERN = r"(?=\d{4}-(?!02-(?:29|3)|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01]))"
_FAST_PATH_TYPE_PATTERNS = _TYPE_PATTERNS | {
    TEXT: r'(?:[^",]++|"(?:[^"]++|"")++")',
    INTEGER: r"-?\d{1,18}",
    DATE: _FAST_PATH_DATE_PATTERN + _TYPE_PATTERNS[DATE],
    TIMESTAMP: _FAST_PATH_DATE_PATTERN + _TYPE_PATTERNS[TIMESTAMP],
}


def validate_records(lines: DataFrame, schemas: Schemas) -> DataFrame:
    """Validate each ``line_text`` against the schema for its ``table_name``, in a single pass.

    Adds ``fields``, ``reason`` and ``column_name``. The reason is null for valid records, otherwise
    the first failed check of 'quoting', 'field_count', 'bad_value' and 'missing_required'. For the
    last two, ``column_name`` is the first failing column.
    """
    fields = col("fields")
    column_specs = _schema_map_literal(schemas)[col("table_name")]

    def find_first_position(predicate) -> Column:
        return array_position(zip_with(fields, column_specs, predicate), True).cast(
            "int"
        )

    error_positions = struct(
        find_first_position(
            lambda text, spec: (text != "") & _is_unparseable(text, spec.type)
        ).alias("bad"),
        find_first_position(lambda text, spec: (text == "") & spec.required).alias(
            "missing"
        ),
    )
    invalid_pos = col("_places.bad")
    missing_pos = col("_places.missing")
    field_count_ok = size(fields) == size(column_specs)
    reason = (
        when(fields.isNull(), "quoting")
        .when(~field_count_ok, "field_count")
        .when(invalid_pos > 0, "bad_value")
        .when(missing_pos > 0, "missing_required")
    )
    failed_column = when(
        field_count_ok,
        get(
            column_specs, when(invalid_pos > 0, invalid_pos).otherwise(missing_pos) - 1
        ),
    )
    checked_df = computed_once(
        split_fields(lines),
        "_places",
        when(~_passes_fast_path(schemas), error_positions),
    )
    return checked_df.withColumns(
        {"reason": reason, "column_name": failed_column["name"]}
    ).drop("_places")


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each ``line_text`` into an array of unquoted ``fields``; null if quoting is invalid."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    line = col("line_text")
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})")
    )
    fields = when(~line.contains('"'), split(line, ","))
    fields = fields.when(line.rlike(_RECORD_PATTERN), transform(quoted_fields, unquote))
    return computed_once(lines, "fields", fields)


def typed_field(schema: StructType, name: str) -> Column:
    """Extract column ``name`` from a valid record's ``fields`` and cast it to its schema type."""
    text = get("fields", schema.fieldNames().index(name))
    return when(text != "", _value(text, schema[name].dataType)).alias(name)


def typed_fields(schema: StructType) -> list[Column]:
    """Extract and cast all columns of ``schema`` from a valid record's ``fields``."""
    return [typed_field(schema, name) for name in schema.fieldNames()]


def _passes_fast_path(schemas: Schemas) -> Column:
    """Accept most valid records with a single regex match, so they skip per-field validation."""
    is_valid = lit(False)
    for table_name, schema in schemas.items():
        patterns = [
            f"(?:{_FAST_PATH_TYPE_PATTERNS[f.dataType]}){'?' if f.nullable else ''}"
            for f in schema
        ]
        matches = col("line_text").rlike(rf"\A{','.join(patterns)}\z")
        is_valid = when(col("table_name") == table_name, matches).otherwise(is_valid)
    return is_valid


def _schema_map_literal(schemas: Schemas) -> Column:
    """Build a map literal from each table name to its column specs."""
    specs_by_table = {
        table_name: [
            {"name": f.name, "type": f.dataType.typeName(), "required": not f.nullable}
            for f in schema
        ]
        for table_name, schema in schemas.items()
    }
    map_type = (
        "map<string, array<struct<name: string, type: string, required: boolean>>>"
    )
    return from_json(lit(json.dumps(specs_by_table)), map_type)


def _is_unparseable(text: Column, type_name: Column) -> Column:
    unparseable = when(type_name == TEXT.typeName(), False)
    for data_type, pattern in _TYPE_PATTERNS.items():
        is_invalid = ~text.rlike(rf"\A{pattern}\z") | _value(text, data_type).isNull()
        unparseable = unparseable.when(type_name == data_type.typeName(), is_invalid)
    return unparseable


def _value(text: Column, data_type: DataType) -> Column:
    return (concat(text, lit("Z")) if data_type == TIMESTAMP else text).try_cast(
        data_type
    )
