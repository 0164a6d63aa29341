-- Each population's most frequent disk ids.
-- uses: populations
SELECT population,
       (row_number() OVER (PARTITION BY population ORDER BY count(*) DESC, disk_id NULLS LAST))::INT AS disk_rank,
       disk_id, count(*) AS record_count, count(DISTINCT model_code) AS model_count, min(seen) AS first_at,
       max(seen) AS last_at
FROM populations
GROUP BY population, disk_id
QUALIFY disk_rank <= if(population = 'failures', 100, 50)
