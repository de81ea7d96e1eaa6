"""Permissive parsing of JSON payloads that may be malformed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    from_json,
    inline,
    lit,
    map_entries,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_CORRUPT_RECORD_COLUMN = "_damaged_text"
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
# Literals that Spark parses as infinite in addition to "Infinity" and "-Infinity".
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")


def with_payload(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Add one column per field of ``schema``, parsed from the JSON object in ``json_col``.

    Malformed or non-object JSON yields nulls for all fields, while a type mismatch nulls only the
    affected field. For duplicate keys, the last value is used.
    """
    existing_names = {name.lower() for name in df.columns}
    conflicts = [name for name in schema.names if name.lower() in existing_names]
    if conflicts:
        raise ValueError(
            f"Payload fields clash with existing columns: {', '.join(conflicts)}"
        )

    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = col("_decoded")
    last_values = col("_last")
    raw_doubles = col("_spelt")
    double_fields = [field.name for field in schema if field.dataType == DoubleType()]

    def nullify_if_invalid(field: StructField) -> Column:
        if field.dataType == StringType():
            return parsed[field.name]
        is_valid = last_values.isNull() | last_values[field.name].isNotNull()
        if field.name in double_fields:
            is_valid &= raw_doubles.isNull() | ~raw_doubles[field.name].isin(
                *_NONSTANDARD_INFINITIES
            )
        return when(is_valid, parsed[field.name])

    return (
        df.withColumn(
            "_decoded", from_json(json_col, parse_schema, _CORRUPT_RECORD_OPTIONS)
        )
        .withColumn("_last", _parse_last_values(parsed[_CORRUPT_RECORD_COLUMN], schema))
        .withColumn(
            "_spelt", _extract_raw_doubles(col(json_col), parsed, double_fields)
        )
        .select(
            *df.columns,
            *(nullify_if_invalid(field).alias(field.name) for field in schema),
        )
    )


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns without re-evaluating it in downstream filters.

    With a plain projection, Spark would inline the whole expression, including any JSON parsing,
    into every predicate that references one of the fields.
    """
    return inline(array(struct_col))


def _parse_last_values(corrupt_record: Column, schema: StructType) -> Column:
    """Reparse a corrupt record into a struct, nulling each field whose last value is invalid.

    If the last value of a duplicate key has the wrong type, Spark falls back to an earlier one.
    Only records with a type error can be affected, so only those are parsed again.
    """
    non_string_fields = [
        field.name for field in schema if field.dataType != StringType()
    ]
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in non_string_fields]
    )
    # A variant would serialise 1.0 as 1, which an integer field would then accept.
    fractional_json = replace(corrupt_record, lit(".0"), lit(".5"))
    return from_json(to_json(from_json(fractional_json, variant_schema)), schema)


def _extract_raw_doubles(
    json_col: Column, parsed: Column, double_fields: list[str]
) -> Column:
    """Extract double fields as raw strings, reparsing only records with an infinite value."""
    abs_values = array(*(F.abs(parsed[name]) for name in double_fields)).cast(
        "array<double>"
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in double_fields]
    )
    return from_json(
        when(array_contains(abs_values, float("inf")), json_col), string_schema
    )


def parse_json_entries(json_col: Column | str) -> Column:
    """Return a JSON object's top-level (key, value) pairs in order, or null if it is malformed."""
    return map_entries(from_json(json_col, "map<string,string>"))


def encode_payload(schema: StructType) -> Column:
    """Serialise the columns in ``schema`` to a JSON object string, including null fields."""
    return to_json(struct(*schema.names), {"ignoreNullFields": "false"})
