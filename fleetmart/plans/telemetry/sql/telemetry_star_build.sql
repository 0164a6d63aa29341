-- The daily fact of all models, made by joining both dimensions.
-- uses: clean_readings, drive_dimension, calendar_dimension
SELECT sha256(ssd_key || '|' || observation_date) AS smart_daily_key, ssd_key, date_key AS observation_date_key,
       observation_date, r_5,
       array_to_string(list_transform(measure_list, lambda v: coalesce(v::VARCHAR, '')), ',') AS measure_values
FROM clean_readings
JOIN drive_dimension USING (disk_id, model_code)
JOIN calendar_dimension ON observation_date = full_date
