-- Counts, range, mean and spread of every measure per year.
-- uses: measure_cells
SELECT data_year, variable, count(*) AS total_rows, count(value) AS non_null_rows,
       total_rows - non_null_rows AS null_rows,
       round(100 * null_rows / total_rows, 6) AS null_percent, min(value) AS minimum, max(value) AS maximum,
       avg(value::DOUBLE) AS mean, stddev_samp(value) AS standard_deviation, var_samp(value) AS sample_variance
FROM measure_cells
GROUP BY data_year, variable
