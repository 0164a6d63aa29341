-- The labelled feature rows that have the weekly shifts of all four baseline counters.
-- uses: feature_families, horizon_labels
SELECT target_30d, list(mean_shift_7d ORDER BY measure[3:]::INT) AS shifts
FROM feature_families JOIN horizon_labels USING (smart_daily_key)
WHERE measure IN ('r_5', 'r_187', 'r_197', 'r_199') AND target_30d IS NOT NULL
GROUP BY smart_daily_key, target_30d
HAVING count(mean_shift_7d) = 4
