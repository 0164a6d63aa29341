-- The exact numbers that the estimate of active drives approximates.
-- uses: identified_readings
SELECT model_code, period, count(*) AS reading_count, count(DISTINCT disk_id) AS disks
FROM (SELECT model_code, disk_id, unnest([strftime(observation_date, '%Y-%m'), 'ALL']) AS period
      FROM identified_readings)
GROUP BY model_code, period
