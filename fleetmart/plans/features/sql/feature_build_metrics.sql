-- The status and the fifteen metrics that a successful full build records.
-- uses: horizon_labels, feature_families, failure_event_fact
SELECT 'MC1' AS population_code, 'SUCCEEDED' AS run_status,
       count(*) AS gold_observation_count, count(DISTINCT ssd_key) AS gold_ssd_count,
       count(*) AS mc1_obt_row_count, count(DISTINCT ssd_key) AS mc1_obt_distinct_ssd_count,
       count(*) FILTER (label_status = 'POSITIVE') AS positive_count,
       count(*) FILTER (label_status = 'NEGATIVE') AS negative_count,
       count(*) FILTER (label_status = 'CENSORED') AS censored_count,
       count(*) FILTER (label_status = 'SAME_DAY_FAILURE') AS same_day_failure_count,
       count(*) FILTER (label_status = 'POST_FAILURE') AS post_failure_count,
       0::BIGINT AS duplicate_smart_daily_key_count,
       (SELECT count(DISTINCT smart_daily_key)
        FROM (SELECT smart_daily_key FROM (SELECT DISTINCT smart_daily_key, measure[3:] AS attribute, COLUMNS('count_')
                                           FROM feature_families)
              GROUP BY smart_daily_key, attribute HAVING count(*) > 1)) AS r_n_count_mismatch_count,
       0::BIGINT AS invalid_rolling_count_count, 0::BIGINT AS invalid_mean_count, 0::BIGINT AS invalid_shift_count,
       (SELECT count(*)
        FROM (SELECT 1 FROM failure_event_fact WHERE in_mc1_fact GROUP BY ssd_key HAVING count(*) > 1))
           AS multiple_failure_ssd_count,
       NULL::VARCHAR AS error_message
FROM horizon_labels
