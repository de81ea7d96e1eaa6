"""Silver layer: valid bronze rows, deduplicated by content hash and partitioned by event date."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tierlake.layers.rules import filter_valid_rows
from tierlake.operators.survivors import first_per_key
from tierlake.plans.dataset import Dataset
from tierlake.sources.feeds import Source
from tierlake.streaming.job import StreamJob, exclude_stored_keys
from tierlake.streaming.repeats import drop_repeats, thin_repeats
from tierlake.tables.days import gathered_by_day
from tierlake.tables.lake import Lake, Table


@dataclass(frozen=True)
class SilverOptions:
    """Deduplication and event-time options for the silver stream.

    Attributes:
        forget_keys: bound the state by evicting keys older than the watermark, at the cost of
            missing duplicates that arrive far apart. Fixed for the lifetime of a checkpoint.
        future_guard: reject events more than this interval ahead of the dataset's reference clock.
        guard_clock: an expression that overrides the reference clock for ``future_guard``.
        thin_first: deduplicate within each task before the shuffle, so that a hot key does not
            overload a single task. Can be changed between runs.
    """

    forget_keys: bool = False
    future_guard: str | None = None
    guard_clock: str | None = None
    thin_first: bool = True

    def applied_to(self, dataset: Dataset) -> Dataset:
        """Return the dataset with the future guard rule added, if one is configured."""
        if self.future_guard is None:
            return dataset
        return dataset.with_future_guard(self.future_guard, self.guard_clock)


DEFAULT_SILVER_OPTIONS = SilverOptions()


def silver_table(lake: Lake, dataset: Dataset) -> Table:
    """Return the dataset's silver table, configured for writing."""
    return lake.table("silver", dataset.name, day_column=dataset.event_time)


def overwrite_silver(lake: Lake, dataset: Dataset, df: DataFrame) -> Table:
    """Overwrite the dataset's silver table with ``df``, keeping the file count per day low."""
    table = silver_table(lake, dataset)
    table.overwrite(gathered_by_day(df, dataset.event_time))
    return table


def with_silver_ingest_ts(df: DataFrame) -> DataFrame:
    """Add the processing time as ``silver_ingest_ts``."""
    return df.withColumn("silver_ingest_ts", current_timestamp())


def clean_stream(
    bronze: DataFrame, dataset: Dataset, options: SilverOptions = DEFAULT_SILVER_OPTIONS
) -> DataFrame:
    """Validate rows, apply the watermark, then deduplicate.

    Validation runs first so an invalid row cannot advance the watermark or displace a valid one.
    """
    valid_df = filter_valid_rows(bronze, options.applied_to(dataset))
    if options.thin_first:
        valid_df = thin_repeats(valid_df, dataset.key, dataset.event_time)
    return with_silver_ingest_ts(
        drop_repeats(
            valid_df,
            dataset.key,
            dataset.event_time,
            dataset.lateness,
            options.forget_keys,
        )
    )


def silver_job(
    lake: Lake,
    dataset: Dataset,
    bronze: Source | None = None,
    options: SilverOptions = DEFAULT_SILVER_OPTIONS,
) -> StreamJob:
    """Build the bronze-to-silver streaming job. ``bronze`` defaults to the lake's bronze table."""
    clean = partial(clean_stream, dataset=dataset, options=options)
    return StreamJob(
        lake,
        layer="silver",
        name=dataset.name,
        source=bronze or lake.table("bronze", dataset.name),
        transform=clean,
        labels={"source": f"bronze_{dataset.name}"},
        day_column=dataset.event_time,
        # Exclude existing keys only after cleaning, so the new deduplication state includes them.
        recovery=lambda df, existing_df: exclude_stored_keys(
            clean(df), existing_df, [dataset.key]
        ),
    )


def get_earliest_records(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the earliest valid record per key by event time, breaking ties by arrival order."""
    order_by = [dataset.event_time, *dataset.arrival]
    return first_per_key(filter_valid_rows(bronze, dataset), [dataset.key], order_by)
