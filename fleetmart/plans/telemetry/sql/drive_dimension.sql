-- Every drive in the clean readings or the failures.
-- uses: clean_readings
SELECT sha256(disk_id || '|' || model_code) AS ssd_key, disk_id, model_code
FROM (SELECT disk_id, model_code FROM clean_readings UNION SELECT disk_id, model_code FROM drive_failures)
