-- The disk ids with several models, per year and over all years.
WITH scoped AS (
    SELECT unnest([year(source_date)::VARCHAR, 'ALL']) AS scope, year(source_date)::INT AS data_year, disk_id,
           model_code,
           observation_date
    FROM smart_readings
)
SELECT scope, disk_id, count(DISTINCT model_code) AS model_count,
       string_agg(DISTINCT model_code, ', ' ORDER BY model_code) AS model_codes, count(*) AS record_count,
       min(observation_date) AS first_observation, max(observation_date) AS last_observation,
       count(DISTINCT data_year) AS year_count, min(data_year) AS first_data_year, max(data_year) AS last_data_year,
       count(*) OVER (PARTITION BY scope) AS conflict_count
FROM scoped
GROUP BY scope, disk_id
HAVING model_count > 1
