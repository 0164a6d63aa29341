-- Each model's ten leading signatures per year.
-- uses: reading_nulls
WITH counts AS (
    SELECT data_year, coalesce(model_code, '<NULL_MODEL>') AS model_code, to_json(signature)::VARCHAR AS null_pattern,
           count(*) AS row_count
    FROM reading_nulls GROUP BY ALL
)
SELECT data_year, model_code, (row_number() OVER ranking)::INT AS pattern_rank, sha256(null_pattern) AS null_pattern_id,
       null_pattern, row_count, (sum(row_count) OVER (PARTITION BY data_year, model_code))::BIGINT AS model_rows,
       (sum(row_count) OVER (PARTITION BY data_year, null_pattern))::BIGINT AS pattern_rows,
       round(100 * row_count / model_rows, 6) AS model_percent,
       round(100 * row_count / pattern_rows, 6) AS model_share_of_pattern,
       round(100 * sum(row_count) OVER ranking / model_rows, 6) AS cumulative_model_percent
FROM counts
WINDOW ranking AS (PARTITION BY data_year, model_code ORDER BY row_count DESC, sha256(null_pattern))
QUALIFY pattern_rank <= 10
