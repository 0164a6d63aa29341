-- The ten busiest known pickup zones of each slot.
-- uses: trip_star_build, trip_date_dimension, trip_time_dimension
WITH demand AS (
    SELECT is_weekend, period_of_day, locationid AS location_key, borough, zone_name, count(*) AS trip_count,
           avg(fare_amount) AS mean_fare
    FROM trip_star_build
    JOIN trip_date_dimension USING (date_key)
    JOIN trip_time_dimension USING (time_key)
    JOIN taxi_zones ON locationid = pickup_location_key
    GROUP BY ALL
)
SELECT is_weekend, period_of_day, (row_number() OVER (slot ORDER BY trip_count DESC, location_key))::INT AS zone_rank,
       location_key, borough, zone_name, trip_count, 100 * trip_count / sum(trip_count) OVER slot AS slot_percent,
       mean_fare
FROM demand
WINDOW slot AS (PARTITION BY is_weekend, period_of_day)
QUALIFY zone_rank <= 10
