-- Each measure per day before the first failure, beside the healthy days of drives that never fail.
-- uses: cohort_days, horizon_labels
WITH cells AS (
    SELECT upper(measure) AS variable, value::DOUBLE AS value, days_to_failure, label_status
    FROM (FROM cohort_days UNPIVOT (value FOR measure IN (COLUMNS('^[nr]_\d+$'))))
    JOIN horizon_labels USING (smart_daily_key)
), approach AS (
    SELECT variable, days_to_failure, count(*) AS value_count, avg(value) AS mean, median(value) AS median
    FROM cells WHERE days_to_failure >= 0 GROUP BY ALL
), healthy AS (
    SELECT variable, count(*) AS size, avg(value) AS baseline_mean, median(value) AS baseline_median,
           if(min(value) < max(value), stddev_samp(value), NULL) AS deviation
    FROM cells WHERE days_to_failure IS NULL AND label_status = 'NEGATIVE' GROUP BY ALL
)
SELECT approach.*, coalesce(size, 0) AS baseline_count, baseline_mean, baseline_median,
       (mean - baseline_mean) / deviation AS standardized_difference
FROM approach LEFT JOIN healthy USING (variable)
