-- The MC1 readings that are no cohort day.
-- uses: judged_cohort_readings
SELECT source_archive, source_file, source_row, disk_id, model_code, observation_date, audit_reason
FROM judged_cohort_readings
WHERE audit_reason IS NOT NULL
