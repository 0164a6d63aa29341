-- The columns with nulls, ranked per year.
-- uses: reading_nulls
SELECT data_year, variable, count(*) AS null_rows, 100 * count(*) / any_value(year_rows) AS null_percent,
       (row_number() OVER (PARTITION BY data_year ORDER BY count(*) DESC, variable))::INT AS null_rank
FROM (SELECT data_year, count(*) OVER (PARTITION BY data_year) AS year_rows, unnest(combination) AS variable
      FROM reading_nulls)
GROUP BY data_year, variable
