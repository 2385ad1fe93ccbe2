"""Strict NDJSON parsing, where each line must contain exactly one JSON object."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

CORRUPT_RECORD = "_corrupt_record"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})'


def is_blank(line: Column) -> Column:
    return F.trim(line).isin("", "\r")


def is_single_object(line: Column) -> Column:
    """Check whether ``line`` is a single JSON object with no trailing content.

    Spark's JSON functions stop at the end of the first value. Wrapping the line in an array forces them to
    parse any trailing content, which either causes a syntax error or changes the array length.
    """
    is_braced = line.rlike(r"(?s)\A\s*\{.*\}\s*\z")
    return is_braced & F.json_array_length(
        F.concat(F.lit("["), line, F.lit(",0]"))
    ).eqNullSafe(2)


def disambiguate_field_names(data_type: DataType) -> DataType:
    """Recursively append underscores to colliding field names, since JSON is case-sensitive and Spark is not."""
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields: dict[str, StructField] = {}
    for field in data_type:
        name = field.name
        while name.lower() in fields:
            name += "_"
        fields[name.lower()] = StructField(
            name, disambiguate_field_names(field.dataType)
        )
    return StructType(list(fields.values()))


def parse_object(line: Column, schema: StructType) -> Column:
    """Parse ``line`` with the all-string ``schema`` into a struct with unique field names.

    A trailing corrupt-record field is set on a syntax error. Numbers are quoted before parsing, because
    ``from_json`` would rewrite ``1.50`` as ``1.5``.
    """
    corrupt_field = disambiguate_field_names(
        StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
    )[-1]
    parse_schema = StructType([*schema, corrupt_field])
    quoted_line = F.regexp_replace(line, _UP_TO_NEXT_NUMBER, '$1"$2"')
    options = {**_STRICT_JSON, "columnNameOfCorruptRecord": corrupt_field.name}
    return F.from_json(quoted_line, parse_schema, options).cast(
        disambiguate_field_names(parse_schema)
    )


def as_variant(line: Column) -> Column:
    """Parse ``line`` as a variant for schema inference; null if ``is_single_object`` or ``parse_object`` rejects it.

    Variants do not support duplicate keys, so such a line falls back to its top-level keys with empty string values.
    """
    keys = F.array_distinct(F.json_object_keys(line))
    keys_only_variant = F.to_variant_object(
        F.map_from_arrays(keys, F.array_repeat(F.lit(""), F.size(keys)))
    )
    is_valid_json = parse_object(line, StructType())[CORRUPT_RECORD].isNull()
    return F.when(
        is_single_object(line),
        F.coalesce(F.try_parse_json(line), F.when(is_valid_json, keys_only_variant)),
    )


def to_string_schema(variant_ddl: str) -> StructType:
    """Convert a ``schema_of_variant_agg`` result to a schema with strings for all primitive and mixed-type fields.

    Unlike the JSON reader's schema inference, that aggregate treats field names as case-sensitive.
    """

    def stringify_type(data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(stringify_type(data_type.elementType))
        if isinstance(data_type, StructType) and len(data_type):
            return StructType(
                [
                    StructField(field.name, stringify_type(field.dataType))
                    for field in data_type
                ]
            )
        return StringType()

    schema = stringify_type(
        DataType.fromDDL(
            re.sub(
                "(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl
            )
        )
    )
    return schema if isinstance(schema, StructType) else StructType()


def top_level_fields(line: Column) -> Column:
    """Return a map of top-level field names to variant values, or null if the line is not a single complete object."""
    return F.when(
        is_single_object(line), F.try_parse_json(line).try_cast("map<string,variant>")
    )


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    spark_type = F.ifnull(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )
    type_map_sql = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'OBJECT', 'object', 'ARRAY', 'array')"
    return F.ifnull(F.try_element_at(F.expr(type_map_sql), spark_type), F.lit("number"))
