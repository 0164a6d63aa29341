-- The reallocated-sector features of every identified reading.
-- uses: identified_readings
SELECT source_archive, source_file, source_row, disk_id, model_code, observation_date, r_5,
       avg(r_5) OVER now7 AS r_5_mean_7d, avg(r_5) OVER now14 AS r_5_mean_14d, avg(r_5) OVER now30 AS r_5_mean_30d,
       count(r_5) OVER now7 AS r_5_count_7d, count(r_5) OVER now14 AS r_5_count_14d,
       count(r_5) OVER now30 AS r_5_count_30d,
       count(r_5) OVER before7 AS r_5_prev_count_7d, count(r_5) OVER before14 AS r_5_prev_count_14d,
       count(r_5) OVER before30 AS r_5_prev_count_30d,
       (r_5_mean_7d IS NOT NULL)::INT AS r_5_mean_valid_7d, (r_5_mean_14d IS NOT NULL)::INT AS r_5_mean_valid_14d,
       (r_5_mean_30d IS NOT NULL)::INT AS r_5_mean_valid_30d,
       r_5_mean_7d - avg(r_5) OVER before7 AS r_5_mean_shift_7d,
       r_5_mean_14d - avg(r_5) OVER before14 AS r_5_mean_shift_14d,
       r_5_mean_30d - avg(r_5) OVER before30 AS r_5_mean_shift_30d,
       (r_5_mean_shift_7d IS NOT NULL)::INT AS r_5_mean_shift_valid_7d,
       (r_5_mean_shift_14d IS NOT NULL)::INT AS r_5_mean_shift_valid_14d,
       (r_5_mean_shift_30d IS NOT NULL)::INT AS r_5_mean_shift_valid_30d
FROM identified_readings
WINDOW series AS (PARTITION BY disk_id, model_code ORDER BY observation_date - DATE '1970-01-01'),
       now7 AS (series RANGE 6 PRECEDING), before7 AS (series RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING),
       now14 AS (series RANGE 13 PRECEDING), before14 AS (series RANGE BETWEEN 27 PRECEDING AND 14 PRECEDING),
       now30 AS (series RANGE 29 PRECEDING), before30 AS (series RANGE BETWEEN 59 PRECEDING AND 30 PRECEDING)
