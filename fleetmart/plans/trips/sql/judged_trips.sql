-- Every raw trip with its outcome in cleaning.
WITH flawed AS (
    SELECT *, CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'MISSING_TIME'
                   WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'NEGATIVE_DURATION'
                   WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 THEN 'BAD_DISTANCE'
                   WHEN fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0 THEN 'BAD_FARE'
                   WHEN total_amount IS NULL OR isnan(total_amount) OR total_amount < 0 THEN 'BAD_TOTAL' END AS defect
    FROM taxi_trips
)
SELECT * EXCLUDE (defect), coalesce(defect, if(row_number() OVER copies = 1, 'KEPT', 'REPEATED')) AS outcome
FROM flawed
WINDOW copies AS (
    PARTITION BY defect, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
    ORDER BY _loaded_at, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, payment_type, fare_amount,
             extra,
             mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
             cbd_congestion_fee, _source_file, _source_year, _source_month
)
