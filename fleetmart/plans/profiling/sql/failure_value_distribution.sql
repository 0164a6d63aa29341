-- The failure labels per variable and value.
-- uses: failure_values
SELECT variable, category, count(*) AS record_count,
       round(100 * count(*) / sum(count(*)) OVER (PARTITION BY variable), 6) AS record_percent
FROM failure_values
GROUP BY variable, category
