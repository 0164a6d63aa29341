-- The pickup seconds of the clean trips.
-- uses: trip_clean_dedupe
SELECT replace(full_time, ':', '')::INT AS time_key, full_time, full_time[1:2]::INT AS hour,
       full_time[4:5]::INT AS minute, full_time[7:8]::INT AS second,
       CASE WHEN full_time < '06' THEN 'Madrugada' WHEN full_time < '12' THEN 'Mañana'
            WHEN full_time < '18' THEN 'Tarde' ELSE 'Noche' END AS period_of_day
FROM (SELECT DISTINCT strftime(tpep_pickup_datetime, '%H:%M:%S') AS full_time FROM trip_clean_dedupe)
