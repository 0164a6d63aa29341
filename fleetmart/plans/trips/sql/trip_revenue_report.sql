-- Clean trips and their sums by month, borough pair and payment method.
-- uses: trip_clean_dedupe, trip_code_dimensions
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, pickup.borough AS pickup_borough,
       dropoff.borough AS dropoff_borough, description AS payment_description, count(*) AS trip_count,
       sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount, sum(trip_distance) AS trip_distance,
       avg(trip_duration_minutes) AS mean_duration_minutes
FROM trip_clean_dedupe
LEFT JOIN taxi_zones AS pickup ON pickup.locationid = pulocationid
LEFT JOIN taxi_zones AS dropoff ON dropoff.locationid = dolocationid
LEFT JOIN trip_code_dimensions ON dimension = 'payment' AND code = payment_type
GROUP BY ALL
