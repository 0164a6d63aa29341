-- The drive-days with several readings.
SELECT data_year, disk_id, model_code, observation_date, count(*) AS row_count,
       count(DISTINCT source_file) AS source_file_count, min(source_file) AS first_source_file,
       max(source_file) AS last_source_file, count(*) OVER (PARTITION BY data_year) AS duplicate_group_count
FROM (SELECT *, year(source_date)::INT AS data_year FROM smart_readings)
GROUP BY data_year, disk_id, model_code, observation_date
HAVING row_count > 1
