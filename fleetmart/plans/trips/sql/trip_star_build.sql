-- The trip fact.
-- uses: trip_clean_dedupe
SELECT trip_id, strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS date_key,
       strftime(tpep_pickup_datetime, '%H%M%S')::INT AS time_key,
       (SELECT locationid FROM taxi_zones WHERE locationid = pulocationid) AS pickup_location_key,
       (SELECT locationid FROM taxi_zones WHERE locationid = dolocationid) AS dropoff_location_key,
       payment_type AS payment_key, ratecodeid AS rate_key, vendorid AS vendor_key,
       passenger_count, trip_distance, trip_duration_minutes, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee, total_amount,
       _source_file, _source_year, _source_month, _loaded_at
FROM trip_clean_dedupe
