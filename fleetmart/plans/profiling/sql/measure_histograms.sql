-- Forty equal-width buckets of every measure per year, found in whole millionths.
-- uses: measure_cells
WITH scaled AS (SELECT *, replace(value::VARCHAR, '.', '')::HUGEINT AS v FROM measure_cells WHERE value IS NOT NULL),
bounded AS (
    SELECT *, min(v) OVER series AS lo, max(v) OVER series AS hi FROM scaled
    WINDOW series AS (PARTITION BY data_year, variable)
)
SELECT data_year, variable, if(lo = hi, 1, least(40, 1 + 40 * (v - lo) // (hi - lo)))::INT AS bucket,
       min(value) AS bin_min, max(value) AS bin_max, count(*) AS row_count
FROM bounded
GROUP BY ALL
