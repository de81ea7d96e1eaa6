"""Reprocess quarantined rows into silver once the cause of their rejection is known."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tierlake.layers.rules import failed_rules, filter_valid_rows
from tierlake.layers.silver import with_silver_ingest_ts
from tierlake.operators.survivors import first_per_key
from tierlake.plans.dataset import Dataset
from tierlake.tables.lake import Lake
from tierlake.tables.merge import insert_missing
from tierlake.tables.upkeep import delete_keys


def release_quarantined_rows(
    lake: Lake, dataset: Dataset, correction: Mapping[str, str]
) -> DataFrame:
    """Correct and revalidate quarantined rows, then move the valid ones to silver.

    ``correction`` maps columns to SQL expressions. Returns all rows after correction, with their
    remaining failed rules and an ``outcome``: 'held' if still quarantined; 'duplicate' if the ID
    is already in silver or a valid row with that ID arrived earlier; otherwise 'released'.

    Silver is committed first and only missing IDs are inserted, so it is safe to retry a run that
    fails before the rows are deleted from quarantine.
    """
    quarantine_table, silver_table = (
        lake.versioned(layer, dataset.name) for layer in ("quarantine", "silver")
    )
    corrected_df = (
        quarantine_table.read()
        .withColumns({name: F.expr(expr) for name, expr in correction.items()})
        .withColumn("failed_rules", failed_rules(dataset))
    )
    valid_df = filter_valid_rows(corrected_df, dataset)
    deduplicated_df = with_silver_ingest_ts(
        first_per_key(valid_df, [dataset.key], dataset.arrival)
    )
    target_cols = [
        name
        for name in silver_table.current().columns
        if name in deduplicated_df.columns
    ]
    inserted_df = insert_missing(
        silver_table, deduplicated_df.select(*target_cols), dataset.key
    )
    delete_keys(quarantine_table, valid_df, *dataset.arrival)

    released_df = deduplicated_df.join(inserted_df, dataset.key, "left_semi").select(
        *dataset.arrival
    )
    fallback_outcome = when(col("failed_rules") == "", "duplicate").otherwise("held")
    return corrected_df.join(
        released_df.withColumn("outcome", lit("released")),
        list(dataset.arrival),
        "left",
    ).withColumn("outcome", coalesce("outcome", fallback_outcome))
