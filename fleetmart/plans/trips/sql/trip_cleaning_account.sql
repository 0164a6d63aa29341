-- Raw trips per period and outcome.
-- uses: judged_trips
SELECT _source_year AS source_year, _source_month AS source_month, outcome, count(*) AS row_count
FROM judged_trips
GROUP BY ALL
