-- Every combination of null columns per year.
-- uses: reading_nulls
SELECT *, count(*) OVER (PARTITION BY data_year) AS observed_pattern_count,
       (row_number() OVER (PARTITION BY data_year
                           ORDER BY null_column_count DESC, record_count DESC, null_columns))::INT AS pattern_rank
FROM (
    SELECT data_year, to_json(combination)::VARCHAR AS null_columns, len(combination)::INT AS null_column_count,
           count(*) AS record_count
    FROM reading_nulls GROUP BY ALL
)
