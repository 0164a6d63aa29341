-- The kept row of every valid trip, with its duration and id.
-- uses: judged_trips
SELECT * EXCLUDE (outcome, _source_file, _source_year, _source_month, _loaded_at),
       date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
       md5(concat(vendorid, '|', tpep_pickup_datetime, '|', tpep_dropoff_datetime, '|', pulocationid, '|', dolocationid,
                  '|', abs(total_amount))) AS trip_id,
       _source_file, _source_year, _source_month, _loaded_at
FROM judged_trips
WHERE outcome = 'KEPT'
