-- The daily fact of the cohort, made by joining both dimensions.
-- uses: cohort_extract, drive_dimension, calendar_dimension
SELECT sha256(ssd_key || '|' || observation_date) AS smart_daily_key, ssd_key, date_key AS observation_date_key,
       observation_date, COLUMNS('^[nr]_\d+$')
FROM cohort_extract
JOIN drive_dimension USING (disk_id, model_code)
JOIN calendar_dimension ON observation_date = full_date
