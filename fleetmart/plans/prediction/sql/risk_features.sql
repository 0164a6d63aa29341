-- The weekly level and rise of each error counter, and the target, for every cohort day.
-- uses: feature_families, horizon_labels
SELECT smart_daily_key, ssd_key, observation_date, COLUMNS('_7d$'), target_30d
FROM horizon_labels
JOIN (
    PIVOT feature_families
    ON measure IN ('r_1', 'r_5', 'r_170', 'r_171', 'r_172', 'r_187', 'r_195', 'r_196', 'r_197', 'r_198',
                   'n_1', 'n_5', 'n_170', 'n_171', 'n_172', 'n_187', 'n_195', 'n_196', 'n_197', 'n_198')
    USING any_value(mean_7d) AS mean_7d, any_value(mean_shift_7d) AS mean_shift_7d
    GROUP BY smart_daily_key
) USING (smart_daily_key)
