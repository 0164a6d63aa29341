-- The days that the risk model scores, with their target and reallocated sectors.
-- uses: cohort_days, horizon_labels
SELECT smart_daily_key, ssd_key, observation_date, target_30d, r_5
FROM horizon_labels JOIN cohort_days USING (smart_daily_key, ssd_key, observation_date)
WHERE observation_date >= '2019-01-01'
