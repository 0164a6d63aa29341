-- The readings under their year's name, and the failures.
SELECT year(source_date)::VARCHAR AS population, disk_id, model_code, observation_date::TIMESTAMP AS seen
FROM smart_readings
UNION ALL
SELECT 'failures', disk_id, model_code, failure_at FROM drive_failures
