"""Retract trips from the silver layer."""

from pyspark.sql import DataFrame

from tierlake.plans.dataset import Dataset
from tierlake.sources.scratch import materialized
from tierlake.tables.lake import Lake
from tierlake.tables.merge import MERGE_COLUMNS, insert_missing
from tierlake.tables.upkeep import delete_keys


def retract(lake: Lake, dataset: Dataset, ids_df: DataFrame) -> None:
    """Move the silver rows with the given ids to the ``retracted`` table for review.

    Rows are copied before they are deleted, so a run that fails in between loses no data and is
    safe to retry. The next gold refresh removes them from the aggregates.
    """
    silver, retracted = (
        lake.versioned(layer, dataset.name) for layer in ("silver", "retracted")
    )
    with materialized(ids_df.select(dataset.key).distinct()) as keys_df:
        matched_df = (
            silver.read().drop(*MERGE_COLUMNS).join(keys_df, dataset.key, "left_semi")
        )
        retracted.create(matched_df.schema)
        insert_missing(retracted, matched_df, dataset.key)
        delete_keys(silver, keys_df, dataset.key)
