-- The identity of each cohort day with both families of reallocated sectors.
-- uses: cohort_days, feature_families
SELECT *
FROM (SELECT smart_daily_key, ssd_key, disk_id, model_code, observation_date_key, observation_date FROM cohort_days)
JOIN (
    SELECT smart_daily_key, value AS r_5, COLUMNS('^.*_\d+d$') AS 'r_5_\0' FROM feature_families WHERE measure = 'r_5'
) USING (smart_daily_key)
JOIN (
    SELECT smart_daily_key, value AS n_5, COLUMNS('^.*_\d+d$') AS 'n_5_\0' FROM feature_families WHERE measure = 'n_5'
) USING (smart_daily_key)
