-- Volume, empty readings and delay per observation day.
-- uses: retained_readings
SELECT observation_date, count(*) AS reading_count, count(*) FILTER (list_count(measure_list) = 0) AS empty_count,
       count(*) FILTER (delay > 1) AS late_count, max(delay)::INT AS max_delay_days,
       max(ingested_at) AS last_ingested_at
FROM (SELECT *, make_timestamp(epoch_us(ingested_at))::DATE - observation_date AS delay FROM retained_readings)
WHERE observation_date IS NOT NULL
GROUP BY observation_date
