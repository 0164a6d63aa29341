-- The hundred leading MC1 signatures per year.
-- uses: reading_nulls
WITH counts AS (
    SELECT data_year, to_json(signature)::VARCHAR AS null_pattern, count(*) AS row_count
    FROM reading_nulls WHERE upper(model_code) = 'MC1' GROUP BY ALL
),
leaders AS (
    SELECT data_year, (row_number() OVER ranking)::INT AS pattern_rank, sha256(null_pattern) AS null_pattern_id,
           null_pattern, row_count, (sum(row_count) OVER (PARTITION BY data_year))::BIGINT AS mc1_rows,
           round(100 * row_count / mc1_rows, 6) AS mc1_percent,
           round(100 * sum(row_count) OVER ranking / mc1_rows, 6) AS cumulative_mc1_percent
    FROM counts
    WINDOW ranking AS (PARTITION BY data_year ORDER BY row_count DESC, sha256(null_pattern))
    QUALIFY pattern_rank <= 100
)
SELECT *, (1 + count(*) FILTER (cumulative_mc1_percent < 90) OVER (PARTITION BY data_year))::INT AS patterns_for_90
FROM leaders
