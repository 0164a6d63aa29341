-- The days on which an identified drive delivered a clean reading or failed.
-- uses: clean_readings
SELECT *
FROM (
    SELECT disk_id, model_code, observation_date AS seen, false AS failed FROM clean_readings
    UNION ALL
    SELECT disk_id, model_code, failure_at::DATE, true FROM drive_failures
)
WHERE disk_id IS NOT NULL AND model_code IS NOT NULL AND seen IS NOT NULL
