"""Clustering of zones by their hourly demand profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)

from tierlake.functions.times import hour_of_day
from tierlake.operators.kmeans import cluster_histograms
from tierlake.sources.scratch import materialize


def cluster_by_hourly_demand(trips: DataFrame, k: int = 4) -> DataFrame:
    """Cluster pickup zones by the share of their trips in each UTC hour of the day.

    K-means is initialized by assigning each zone to its busiest of ``k`` equal periods of the day.
    Zones are weighted by trip count, and each cluster is labelled with its lowest zone ID.
    """
    hourly_counts = (
        trips.filter(col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", hour_of_day("event_ts_parsed").alias("hour"))
        .count()
    )
    count_by_hour = map_from_entries(collect_list(struct("hour", "count")))
    counts = transform(
        sequence(lit(0), lit(23)), lambda hour: coalesce(count_by_hour[hour], lit(0))
    )
    histograms = materialize(
        hourly_counts.groupBy("pu_location_id").agg(
            counts.alias("counts"), F.sum("count").alias("weight")
        )
    )

    periods = [
        [hour for hour in range(24) if hour * k // 24 == index] for index in range(k)
    ]
    period_totals = array(
        *(sum((col("counts")[hour] for hour in period), lit(0)) for period in periods)
    )
    clustered_df = cluster_histograms(
        histograms, array_position(period_totals, array_max(period_totals)), k
    )

    cluster_ids = clustered_df.groupBy("cluster").agg(
        F.min("pu_location_id").alias("cluster_id")
    )
    return clustered_df.join(cluster_ids, "cluster").select(
        "pu_location_id",
        col("weight").alias("trips"),
        "cluster_id",
        col("distance").alias("centre_distance"),
    )
