-- Each drive's reallocated-sector features on its latest day.
-- uses: identified_readings
WITH days AS (
    SELECT disk_id, model_code, observation_date AS seen, max(r_5) AS v,
           max(observation_date) OVER (PARTITION BY disk_id, model_code) - observation_date AS age
    FROM identified_readings GROUP BY disk_id, model_code, observation_date
)
SELECT disk_id, model_code, max(seen) AS observation_date, max(v) FILTER (age = 0) AS r_5,
       avg(v) FILTER (age < 7) AS r_5_mean_7d, avg(v) FILTER (age < 14) AS r_5_mean_14d,
       avg(v) FILTER (age < 30) AS r_5_mean_30d,
       count(v) FILTER (age < 7) AS r_5_count_7d, count(v) FILTER (age < 14) AS r_5_count_14d,
       count(v) FILTER (age < 30) AS r_5_count_30d,
       count(v) FILTER (age // 7 = 1) AS r_5_prev_count_7d, count(v) FILTER (age // 14 = 1) AS r_5_prev_count_14d,
       count(v) FILTER (age // 30 = 1) AS r_5_prev_count_30d,
       (r_5_mean_7d IS NOT NULL)::INT AS r_5_mean_valid_7d, (r_5_mean_14d IS NOT NULL)::INT AS r_5_mean_valid_14d,
       (r_5_mean_30d IS NOT NULL)::INT AS r_5_mean_valid_30d,
       r_5_mean_7d - avg(v) FILTER (age // 7 = 1) AS r_5_mean_shift_7d,
       r_5_mean_14d - avg(v) FILTER (age // 14 = 1) AS r_5_mean_shift_14d,
       r_5_mean_30d - avg(v) FILTER (age // 30 = 1) AS r_5_mean_shift_30d,
       (r_5_mean_shift_7d IS NOT NULL)::INT AS r_5_mean_shift_valid_7d,
       (r_5_mean_shift_14d IS NOT NULL)::INT AS r_5_mean_shift_valid_14d,
       (r_5_mean_shift_30d IS NOT NULL)::INT AS r_5_mean_shift_valid_30d
FROM days
GROUP BY disk_id, model_code
