"""Recover events from dead-letter messages whose payloads can be repaired unambiguously."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    when,
)

from tierlake.functions.payload import parse_json_entries
from tierlake.layers.bronze import to_bronze
from tierlake.plans.dataset import Dataset


def salvage_records(records_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Repair malformed source records and return those that parse successfully as bronze rows.

    ``repairs`` lists the fixes applied, in order: 'unwrapped' extracts the object from an array
    (``element_no`` is its index, otherwise 0), 'trimmed' strips leading text, 'recased' matches
    field name case to the schema, and 'closed' ends a truncated object after its last complete
    entry. A truncated object must retain all identity fields, or it would get the wrong ID.
    """
    json_text = col(dataset.payload_column)
    decoded_df = records_df.withColumn(
        dataset.payload_column, make_valid_utf8(json_text.cast("string"))
    )
    elements = from_json(json_text, "array<string>")
    repaired_df = decoded_df.select(
        *(name for name in records_df.columns if name != dataset.payload_column),
        when(elements.isNotNull(), "unwrapped").alias("repairs"),
        posexplode(coalesce(elements, array(json_text))).alias(
            "element_no", dataset.payload_column
        ),
    )
    repair_exprs = {
        "trimmed": regexp_replace(json_text, r"^\s*[^\s{][^{]*", ""),
        "recased": _normalize_field_case(json_text, dataset),
        "closed": coalesce(
            when(
                parse_json_entries(json_text).isNull(),
                _close_truncated_json(json_text, dataset),
            ),
            json_text,
        ),
    }
    for repair_name, repaired_json in repair_exprs.items():
        repairs = concat_ws(
            ",",
            nullif("repairs", lit("")),
            when(repaired_json != json_text, repair_name),
        )
        repaired_df = repaired_df.withColumns(
            {"repairs": repairs, dataset.payload_column: repaired_json}
        )
    return to_bronze(
        repaired_df.select(*records_df.columns, "element_no", "repairs"), dataset
    ).filter("parse_ok")


def _normalize_field_case(json_text: Column, dataset: Dataset) -> Column:
    for name in dataset.payload.names:
        json_text = regexp_replace(
            json_text, rf'(?i)(?<!\\)"{re.escape(name)}"(?=\s*:)', f'"{name}"'
        )
    return json_text


def _close_truncated_json(json_text: Column, dataset: Dataset) -> Column:
    """Close the object before its last, possibly partial, entry; null if it lacks an ID field."""
    closed_json = concat(regexp_extract(json_text, r'(?s)^(.*),\s*"', 1), lit("}"))
    identity_fields = lit(
        [name for name in dataset.identity if name in dataset.payload.names]
    )
    missing_fields = array_except(
        identity_fields.cast("array<string>"), parse_json_entries(closed_json)["key"]
    )
    return when(missing_fields == array(), closed_json)
