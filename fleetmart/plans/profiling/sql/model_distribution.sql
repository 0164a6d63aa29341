-- Each population's rows per model.
-- uses: populations
WITH models AS (
    SELECT population, model_code, if(upper(model_code) = 'MC1', 'TARGET_MC1', 'OTHER_MODEL') AS model_group,
           count(*) AS record_count, count(DISTINCT disk_id) AS disk_count, min(seen)::DATE AS first_date,
           max(seen)::DATE AS last_date
    FROM populations GROUP BY ALL
)
SELECT *, round(100 * record_count / sum(record_count) OVER (PARTITION BY population), 6) AS record_percent,
       (row_number() OVER (PARTITION BY population
                           ORDER BY model_group DESC, record_count DESC, model_code NULLS LAST))::INT AS display_rank
FROM models
