"""Expected results of the mart jobs in DuckDB SQL, as in :mod:`tierlake.layers.sql`."""

from tierlake.layers.sql import DEMAND_AGGREGATES, HOURLY_DEMAND, REVENUE_AGGREGATE
from tierlake.monitoring.sql import nearest_rank_percentile

_WATERMARK = """(
    SELECT date_trunc('millisecond', max(event_ts_parsed)) - INTERVAL 1 HOUR FROM trip_history)"""

DENSE_SERIES = f"""
WITH hours AS (
    SELECT DISTINCT date_trunc('day', event_ts_parsed) + to_hours(unnest(range(24))) AS hour_start
    FROM trip_history
),
earlier AS (
    SELECT pu_location_id AS location_id, hour_start + to_hours(ago) AS hour_start, ago, trips AS n
    FROM (SELECT *, unnest(range(24) || [168]) AS ago FROM ({HOURLY_DEMAND}))
)
SELECT location_id, hour_start, coalesce(sum(n) FILTER (ago = 0), 0)::BIGINT AS trips,
    coalesce(sum(n) FILTER (ago < 24), 0)::BIGINT AS trips_24h,
    coalesce(sum(n) FILTER (ago = 168), 0)::BIGINT AS trips_week_before
FROM (
    SELECT location_id, unnest((SELECT list(hour_start) FROM hours)) AS hour_start FROM taxi_zones)
LEFT JOIN earlier USING (location_id, hour_start) GROUP BY 1, 2
"""

WEEKLY_PROFILE = f"""
WITH observed AS (
    SELECT isodow(event_ts_parsed) AS weekday,
        count(DISTINCT event_ts_parsed::DATE) AS observed_days
    FROM trip_history GROUP BY 1
)
SELECT pu_location_id, weekday::INTEGER AS weekday, hour(hour_start)::INTEGER AS hour_of_day,
    sum(n)::BIGINT AS trips, observed_days, sum(n) / observed_days AS mean_trips,
    if(count(*) < observed_days, 0, min(n)) AS min_trips, max(n) AS max_trips
FROM (SELECT pu_location_id, hour_start, trips AS n FROM ({HOURLY_DEMAND}))
JOIN observed ON weekday = isodow(hour_start) GROUP BY 1, 2, 3, observed_days
"""

DEMAND_SURGES = f"""
WITH counts AS ({HOURLY_DEMAND})
SELECT now.pu_location_id, now.hour_start, now.trips,
    coalesce(sum(past.trips), 0)::BIGINT AS prior_trips,
    7 * now.trips / nullif(prior_trips, 0) AS surge_ratio
FROM counts AS now LEFT JOIN counts AS past
    ON past.pu_location_id = now.pu_location_id AND hour(past.hour_start) = hour(now.hour_start)
    AND now.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7
WHERE now.pu_location_id IS NOT NULL
    AND now.hour_start >= (SELECT min(silver_ingest_ts) + INTERVAL 168 HOUR FROM trip_history)
GROUP BY 1, 2, 3 HAVING now.trips >= 5 AND 7 * now.trips > 3 * prior_trips
"""

TOP_ZONES = """
SELECT event_day, district,
    row_number() OVER (district_day ORDER BY trips DESC, location_id)::INTEGER AS place,
    location_id, zone_name, trips, trips / sum(trips) OVER district_day AS district_share
FROM (
    SELECT event_ts_parsed::DATE AS event_day, district, location_id, zone_name, count(*) AS trips
    FROM trip_history JOIN taxi_zones ON location_id = pu_location_id GROUP BY 1, 2, 3, 4)
WINDOW district_day AS (PARTITION BY event_day, district) QUALIFY place <= 3
"""

REVENUE_ROLLUP = f"""
SELECT CASE grouping(event_day, vendor_id, payment_type)
        WHEN 0 THEN 'payment' WHEN 1 THEN 'vendor' WHEN 3 THEN 'day' ELSE 'all' END AS grain,
    event_day, vendor_id, payment_type, count(*) AS trips,
    coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fares,
    coalesce(sum(tip_amount) FILTER (isfinite(tip_amount)), 0) AS tips, {REVENUE_AGGREGATE} AS revenue,
    sum(tip_amount) FILTER (rated) / sum(fare_amount) FILTER (rated) AS tip_rate
FROM (
    SELECT *, event_ts_parsed::DATE AS event_day,
        isfinite(tip_amount) AND isfinite(fare_amount) AND fare_amount > 0 AS rated
    FROM trip_history)
GROUP BY ROLLUP (event_day, vendor_id, payment_type) HAVING trips > 0
"""

_TRIPS_WITH_ZONES = """trip_history
LEFT JOIN taxi_zones AS pickup ON pickup.location_id = pu_location_id
LEFT JOIN taxi_zones AS dropoff ON dropoff.location_id = do_location_id"""

DISTRICT_FLOWS = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY event_day, from_district) AS origin_share
FROM (
    SELECT event_ts_parsed::DATE AS event_day, pickup.district AS from_district,
        dropoff.district AS to_district, count(*) AS trips, {REVENUE_AGGREGATE} AS revenue
    FROM {_TRIPS_WITH_ZONES} GROUP BY 1, 2, 3)
"""

ENRICHED_TRIPS = f"""
SELECT trip_id, event_ts_parsed,
    pu_location_id, pickup.zone_name AS pu_zone_name, pickup.district AS pu_district,
    do_location_id, dropoff.zone_name AS do_zone_name, dropoff.district AS do_district
FROM {_TRIPS_WITH_ZONES}
"""

ROUTE_STATS = f"""
SELECT pu_location_id, do_location_id, count(*) AS trips, count(seconds) AS timed_trips,
    {nearest_rank_percentile("seconds", 50)} AS median_seconds, {nearest_rank_percentile("seconds", 90)} AS p90_seconds,
    avg(trip_distance) FILTER (isfinite(trip_distance)) AS mean_distance,
    avg(fare_amount) FILTER (isfinite(fare_amount)) AS mean_fare
FROM (
    SELECT *, CASE WHEN dropoff_ts_parsed > pickup_ts_parsed
        THEN (epoch_us(dropoff_ts_parsed) - epoch_us(pickup_ts_parsed)) / 1e6 END AS seconds
    FROM trip_history)
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1, 2
"""

NET_FLOW = """
WITH ends AS (
    SELECT pu_location_id AS location_id, pickup_ts_parsed AS moment, true AS pickup
    FROM trip_history
    UNION ALL
    SELECT do_location_id, dropoff_ts_parsed, false FROM trip_history
)
SELECT *,
    sum(net_flow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT
    AS day_balance
FROM (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (pickup) AS pickups,
        count(*) FILTER (NOT pickup) AS dropoffs, dropoffs - pickups AS net_flow
    FROM ends WHERE location_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2)
"""

PEAK_CONCURRENCY = """
WITH levels AS (
    SELECT vendor_id, moment, change, date_trunc('hour', moment) AS hour_start,
        sum(change) OVER (PARTITION BY vendor_id ORDER BY moment) AS under_way
    FROM (
        SELECT vendor_id, unnest([pickup_ts_parsed, dropoff_ts_parsed]) AS moment,
            unnest([1, -1]) AS change
        FROM trip_history WHERE dropoff_ts_parsed > pickup_ts_parsed)
)
SELECT vendor_id, hour_start, count(*) AS started, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels WHERE change = 1 GROUP BY 1, 2
"""

SLIDING_DEMAND = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pu_location_id, {DEMAND_AGGREGATES}
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts_parsed) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM trip_history)
WHERE window_end <= {_WATERMARK} GROUP BY 1, 2, 3
"""

DEMAND_SESSIONS = f"""
WITH gaps AS (
    SELECT *, event_ts_parsed > INTERVAL 10 MINUTE
        + lag(event_ts_parsed) OVER (PARTITION BY pu_location_id ORDER BY event_ts_parsed) AS fresh
    FROM trip_history
),
spells AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY pu_location_id ORDER BY event_ts_parsed)
        AS spell
    FROM gaps
)
SELECT pu_location_id, min(event_ts_parsed) AS spell_start,
    max(event_ts_parsed) + INTERVAL 10 MINUTE AS spell_end, {DEMAND_AGGREGATES}
FROM spells GROUP BY pu_location_id, spell HAVING spell_end <= {_WATERMARK}
"""

VENDOR_DAILY_TOTALS = f"""
SELECT event_ts_parsed::DATE AS event_day, vendor_id, count(*) AS trips, {REVENUE_AGGREGATE} AS revenue,
    count(DISTINCT date_trunc('week', silver_ingest_ts))::INTEGER AS updates
FROM trip_history GROUP BY 1, 2
"""

NEXT_PICKUP_WAITS = f"""
WITH waits AS (
    SELECT do_location_id, hour(dropoff_ts_parsed)::INT AS hour_of_day,
        (SELECT min(epoch_us(other.pickup_ts_parsed)) FROM trip_history AS other
        WHERE other.vendor_id = trip.vendor_id AND other.pu_location_id = trip.do_location_id
            AND other.pickup_ts_parsed > trip.dropoff_ts_parsed AND other.trip_id <> trip.trip_id
        ) - epoch_us(dropoff_ts_parsed) AS wait
    FROM trip_history AS trip
    WHERE vendor_id IS NOT NULL AND do_location_id IS NOT NULL AND dropoff_ts_parsed IS NOT NULL
)
SELECT do_location_id, hour_of_day, count(*) AS dropoffs, count(wait) AS followed,
    {nearest_rank_percentile("wait", 50)} AS median_wait_us, {nearest_rank_percentile("wait", 90)} AS p90_wait_us
FROM waits GROUP BY do_location_id, hour_of_day
"""
