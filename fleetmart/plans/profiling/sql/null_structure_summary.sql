-- Usual null counts, empty readings and split pairs per year.
-- uses: reading_nulls
SELECT data_year, count(*) AS total_rows, count(*) FILTER (len(combination) IN (60, 62, 64, 66)) AS main_rows,
       100 * main_rows / total_rows AS main_percent, count(*) FILTER (len(signature) = 102) AS all_null_rows,
       100 * all_null_rows / total_rows AS all_null_percent,
       count(DISTINCT combination) FILTER (len(split_attributes) > 0) AS mismatched_patterns,
       count(*) FILTER (len(split_attributes) > 0) AS mismatched_rows,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(split_attributes)))), ','), '')
           AS mismatched_attributes
FROM reading_nulls
GROUP BY data_year
