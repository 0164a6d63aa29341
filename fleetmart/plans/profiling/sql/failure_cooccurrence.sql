-- The two hundred most frequent value pairs of every two variables.
-- uses: failure_values
WITH pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, a.category AS value_a, b.category AS value_b,
           count(*) AS record_count
    FROM failure_values AS a JOIN failure_values AS b USING (source_archive, source_file, source_row)
    WHERE a.position < b.position
    GROUP BY ALL
)
SELECT variable_a, variable_b,
       (row_number() OVER (pair ORDER BY record_count DESC, value_a, value_b))::INT AS pair_rank,
       value_a, value_b, record_count, round(100 * record_count / sum(record_count) OVER pair, 6) AS record_percent
FROM pairs
WINDOW pair AS (PARTITION BY variable_a, variable_b)
QUALIFY pair_rank <= 200
