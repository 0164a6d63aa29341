-- Combinations and rows per number of null columns.
-- uses: reading_nulls
SELECT data_year, len(combination)::INT AS null_column_count, count(DISTINCT combination) AS observed_combinations,
       count(*) AS record_count,
       round(100 * count(*) / sum(count(*)) OVER (PARTITION BY data_year), 6) AS record_percent
FROM reading_nulls
GROUP BY data_year, null_column_count
