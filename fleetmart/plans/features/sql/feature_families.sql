-- One row per cohort day and measure, with the measure's value and its 18 features.
-- uses: cohort_days
SELECT smart_daily_key, measure, value,
       avg(value) OVER now7 AS mean_7d, avg(value) OVER now14 AS mean_14d, avg(value) OVER now30 AS mean_30d,
       count(value) OVER now7 AS count_7d, count(value) OVER now14 AS count_14d, count(value) OVER now30 AS count_30d,
       count(value) OVER before7 AS prev_count_7d, count(value) OVER before14 AS prev_count_14d,
       count(value) OVER before30 AS prev_count_30d,
       (mean_7d IS NOT NULL)::INT AS mean_valid_7d, (mean_14d IS NOT NULL)::INT AS mean_valid_14d,
       (mean_30d IS NOT NULL)::INT AS mean_valid_30d,
       mean_7d - avg(value) OVER before7 AS mean_shift_7d, mean_14d - avg(value) OVER before14 AS mean_shift_14d,
       mean_30d - avg(value) OVER before30 AS mean_shift_30d,
       (mean_shift_7d IS NOT NULL)::INT AS mean_shift_valid_7d,
       (mean_shift_14d IS NOT NULL)::INT AS mean_shift_valid_14d,
       (mean_shift_30d IS NOT NULL)::INT AS mean_shift_valid_30d
FROM cohort_days UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^[nr]_\d+$')))
WINDOW series AS (PARTITION BY measure, ssd_key ORDER BY observation_date - DATE '1970-01-01'),
       now7 AS (series RANGE 6 PRECEDING), before7 AS (series RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING),
       now14 AS (series RANGE 13 PRECEDING), before14 AS (series RANGE BETWEEN 27 PRECEDING AND 14 PRECEDING),
       now30 AS (series RANGE 29 PRECEDING), before30 AS (series RANGE BETWEEN 59 PRECEDING AND 30 PRECEDING)
