-- One row per failure that names its drive and time.
WITH keyed AS (
    SELECT *, sha256(disk_id || '|' || model_code) AS ssd_key FROM drive_failures WHERE failure_at IS NOT NULL
)
SELECT sha256(ssd_key || '|' || sha256(source_archive || '|' || source_file || '|' || source_row)) AS failure_event_key,
       ssd_key, strftime(failure_at, '%Y%m%d')::INT AS failure_date_key, failure_at::DATE AS failure_date, failure_at,
       1 AS failure_count, upper(model_code) = 'MC1' AS in_mc1_fact
FROM keyed
WHERE ssd_key IS NOT NULL
