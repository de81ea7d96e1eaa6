"""Detect and correct periods in which a vendor reported kilometres instead of miles.

The fare is a rough proxy for trip length that is independent of the distance unit. Each record
therefore votes for the unit that puts it closer to the median distance for its fare. A change
point is detected when the other unit's cumulative vote lead (CUSUM) reaches a threshold, and is
backdated to the start of that lead.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    exists,
    floor,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    posexplode,
    size,
    struct,
    when,
)

from tierlake.functions.numbers import finite_or_null
from tierlake.functions.times import MICROS_PER_MINUTE, period_number, period_start
from tierlake.operators.lookups import Lookup
from tierlake.sources.scratch import materialize

KILOMETRES_PER_MILE = 1.609344
# Even if 25% of correct records vote for the wrong unit, a lead this large has odds of 1 in 3^30.
SWITCH_VOTE_THRESHOLD = 30


def unit_switches(trips_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each interval (``switched_at``, ``reverted_at``) in which a vendor sent kilometres.

    Both bounds are ingestion times truncated to the minute. ``reverted_at`` is null until a
    switch back to miles is detected. ``history_df`` must be in miles. Votes are pre-aggregated
    per minute, so the size of a vendor's series is bounded by the time span, not the row count.
    """
    series = array_sort(collect_list(struct("minute", "votes")))
    zero = lit(0).cast("long")
    initial_state = _vote_state(array().cast("array<long>"), zero, zero)
    change_points = aggregate(series, initial_state, _update_vote_state)[
        "changes"
    ].alias("changes")
    return (
        _votes_by_minute(trips_df, history_df)
        .groupBy("vendor_id")
        .agg(change_points)
        .select("*", posexplode("changes").alias("place", "minute"))
        .filter(col("place") % 2 == 0)
        .select(
            "vendor_id",
            period_start(col("minute"), MICROS_PER_MINUTE).alias("switched_at"),
            period_start(get("changes", col("place") + 1), MICROS_PER_MINUTE).alias(
                "reverted_at"
            ),
        )
    )


def convert_to_miles(trips_df: DataFrame, switches_df: DataFrame) -> DataFrame:
    """Convert distances ingested in a vendor's kilometre intervals and flag them ``converted``."""
    ingest_ts = col("ingest_ts")
    distance = col("trip_distance")

    def contains_ingest_ts(interval: Column) -> Column:
        has_reverted = coalesce(ingest_ts >= interval["reverted_at"], lit(False))
        return (ingest_ts >= interval["switched_at"]) & ~has_reverted

    intervals = collect_list(struct("switched_at", "reverted_at")).alias("stretches")
    vendor_lookup = Lookup(switches_df.groupBy("vendor_id").agg(intervals), "vendor_id")
    is_km = coalesce(exists("vendor.stretches", contains_ingest_ts), lit(False))
    miles = when(is_km, distance / KILOMETRES_PER_MILE).otherwise(distance)
    enriched_df = vendor_lookup.attach(trips_df, col("vendor_id"), "vendor")
    return enriched_df.withColumns({"trip_distance": miles, "converted": is_km}).drop(
        "vendor"
    )


def _vote_state(change_points: Column, lead: Column, lead_start: Column) -> Column:
    """Build the state struct: change point minutes, the other unit's lead and its start minute."""
    return struct(
        change_points.alias("changes"), lead.alias("lead"), lead_start.alias("since")
    )


def _update_vote_state(tally: Column, step: Column) -> Column:
    """Add one minute's votes to the state. The lead restarts whenever it drops to zero."""
    change_points = tally["changes"]
    zero = lit(0).cast("long")
    switch_votes = when(size(change_points) % 2 == 0, step["votes"]).otherwise(
        -step["votes"]
    )
    lead = greatest(tally["lead"] + switch_votes, zero)
    lead_start = when(tally["lead"] == 0, step["minute"]).otherwise(tally["since"])
    switched_state = _vote_state(
        array_append(change_points, lead_start), zero, lead_start
    )
    return when(lead >= SWITCH_VOTE_THRESHOLD, switched_state).otherwise(
        _vote_state(change_points, lead, lead_start)
    )


def _votes_by_minute(trips_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the net ``votes`` (kilometres minus miles) per vendor and ingestion minute."""
    is_eligible = (finite_or_null("trip_distance") > 0) & (
        finite_or_null("fare_amount") > 0
    )
    median = percentile_approx("trip_distance", 0.5, accuracy=100)
    baseline_df = (
        history_df.filter(is_eligible)
        .groupBy(_fare_bucket().alias("band"))
        .agg(median.alias("miles"))
    )
    eligible_df = trips_df.filter(is_eligible & col("vendor_id").isNotNull())
    is_likely_km = col("trip_distance") > col("usual.miles") * math.sqrt(
        KILOMETRES_PER_MILE
    )
    return (
        Lookup(materialize(baseline_df), "band")
        .attach(eligible_df, _fare_bucket(), "usual")
        .filter(col("usual").isNotNull())
        .groupBy(
            "vendor_id", period_number("ingest_ts", MICROS_PER_MINUTE).alias("minute")
        )
        .agg(F.sum(when(is_likely_km, 1).otherwise(-1)).alias("votes"))
    )


def _fare_bucket() -> Column:
    """Return the fare's log-scale bucket index. Each bucket is about 10% wide."""
    return floor(log(finite_or_null("fare_amount")) * 10)
