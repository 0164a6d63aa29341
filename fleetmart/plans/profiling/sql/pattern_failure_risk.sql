-- The failure rate of the hundred leading MC1 signatures per year.
-- uses: failure_within_horizon, reading_nulls
WITH counts AS (
    SELECT data_year, to_json(signature)::VARCHAR AS null_pattern, count(*) AS size, sum(target_30d)::BIGINT AS hits
    FROM failure_within_horizon JOIN reading_nulls USING (source_archive, source_file, source_row, data_year)
    GROUP BY ALL
),
rates AS (
    SELECT *, 100 * hits / size AS rate, 100 * sum(hits) OVER whole / sum(size) OVER whole AS baseline,
           100 * size / sum(size) OVER whole AS share
    FROM counts WINDOW whole AS (PARTITION BY data_year)
)
SELECT data_year,
       (row_number() OVER (PARTITION BY data_year ORDER BY size DESC, sha256(null_pattern)))::INT AS pattern_rank,
       sha256(null_pattern) AS null_pattern_id, null_pattern, size AS total_observations, size - hits AS target_0_count,
       hits AS target_1_count, round(rate, 6) AS failure_rate_percent, round(baseline, 6) AS baseline_percent,
       round(rate - baseline, 6) AS difference_pp, round(share, 6) AS observation_percent,
       abs(difference_pp) >= 2 AS substantial_difference
FROM rates
QUALIFY pattern_rank <= 100
