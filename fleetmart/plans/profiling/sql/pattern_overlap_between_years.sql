-- The combinations that 2018 and 2019 share, and the rows that they cover.
-- uses: null_patterns
WITH marked AS (
    SELECT *, null_columns IN (SELECT null_columns FROM null_patterns WHERE data_year = 2018
                               INTERSECT SELECT null_columns FROM null_patterns WHERE data_year = 2019) AS shared
    FROM null_patterns WHERE data_year IN (2018, 2019)
)
SELECT data_year, count(*) AS pattern_count, count(*) FILTER (shared) AS shared_pattern_count,
       sum(record_count)::BIGINT AS total_rows, sum(if(shared, record_count, 0))::BIGINT AS shared_rows,
       100 * shared_rows / total_rows AS coverage_percent
FROM marked
GROUP BY data_year
