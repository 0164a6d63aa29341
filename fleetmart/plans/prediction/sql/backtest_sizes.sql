-- The training rows, and each month's test rows, which are the same for every representation.
-- uses: horizon_labels
SELECT unnest(['R', 'N', 'RN']) AS representation, date_trunc('month', observation_date)::DATE AS month_start,
       (SELECT count(target_30d) FROM horizon_labels WHERE observation_date <= '2018-12-01') AS training_rows,
       count(*) AS test_rows, sum(target_30d)::BIGINT AS positive_rows
FROM horizon_labels
WHERE observation_date >= '2019-01-01' AND target_30d IS NOT NULL
GROUP BY month_start
