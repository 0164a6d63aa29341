-- The usable MC1 drive-days with their keys.
-- uses: judged_cohort_readings
SELECT sha256(sha256(disk_id || '|' || r.model_code) || '|' || observation_date) AS smart_daily_key,
       sha256(disk_id || '|' || r.model_code) AS ssd_key, disk_id, upper(r.model_code) AS model_code,
       strftime(observation_date, '%Y%m%d')::INT AS observation_date_key, observation_date, COLUMNS('^[nr]_\d+$')
FROM judged_cohort_readings AS r
WHERE audit_reason IS NULL
