-- The MC1 failure rate with and without each measure.
-- uses: failure_within_horizon, measure_cells
SELECT data_year, variable, count(*) - count(value) AS null_observations, count(value) AS present_observations,
       100 * avg(target_30d) FILTER (value IS NULL) AS rate_when_null_percent,
       100 * avg(target_30d) FILTER (value IS NOT NULL) AS rate_when_present_percent,
       rate_when_null_percent - rate_when_present_percent AS null_minus_present_pp
FROM failure_within_horizon JOIN measure_cells USING (source_archive, source_file, source_row, data_year)
GROUP BY data_year, variable
HAVING null_observations > 0 AND present_observations > 0
