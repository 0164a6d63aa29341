-- The exact count and range of every filled measure, and the values one percent of rank around each quartile.
-- uses: measure_cells
WITH sorted AS (
    SELECT data_year, variable, count(*) AS n, list(value::DOUBLE ORDER BY value) AS ordered
    FROM measure_cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT data_year, variable, n AS non_null_rows, ordered[1] AS minimum, ordered[n] AS maximum,
       [ordered[greatest(1, floor((p - 0.01) * n)::BIGINT)] FOR p IN [0.25, 0.5, 0.75]] AS lower_bounds,
       [ordered[least(n, ceil((p + 0.01) * n)::BIGINT + 1)] FOR p IN [0.25, 0.5, 0.75]] AS upper_bounds
FROM sorted
