-- Every MC1 reading with the reason, if any, for setting it aside.
-- uses: cohort_readings
WITH flawed AS (
    SELECT *, CASE WHEN disk_id IS NULL THEN 'NO_DISK_ID'
                   WHEN observation_date IS NULL THEN 'NO_DATE'
                   WHEN any_raw IS NULL THEN 'NO_RAW_VALUE'
                   WHEN any_normalised IS NULL THEN 'NO_NORMALISED_VALUE' END AS defect
    FROM (SELECT *, coalesce(*COLUMNS('^r_\d+$')) AS any_raw, coalesce(*COLUMNS('^n_\d+$')) AS any_normalised
          FROM cohort_readings)
)
SELECT * EXCLUDE (defect),
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN count(*) OVER (PARTITION BY disk_id, model_code, observation_date, defect) > 1
            THEN 'REPEATED_DRIVE_DAY' END AS audit_reason
FROM flawed
