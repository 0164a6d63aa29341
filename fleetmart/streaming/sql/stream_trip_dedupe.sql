-- The clean trips and their revenue per pickup date and borough.
-- uses: trip_clean_dedupe
SELECT tpep_pickup_datetime::DATE AS pickup_date, borough AS pickup_borough, count(*) AS trip_count,
       sum(total_amount) AS total_amount
FROM trip_clean_dedupe LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ALL
