-- How each model's normalised values depend on its raw ones.
-- uses: attributes
WITH pairs AS (
    SELECT upper(model_code) AS model_code,
           unnest((SELECT list(attribute_id ORDER BY position) FROM attributes)) AS attribute_id,
           unnest(list_value(*COLUMNS('^r_\d+$'))) AS r, unnest(list_value(*COLUMNS('^n_\d+$'))) AS n
    FROM smart_readings
), ranked AS (
    SELECT *, rank() OVER (series ORDER BY r) + count(*) OVER (series ORDER BY r) AS r_rank,
           rank() OVER (series ORDER BY n) + count(*) OVER (series ORDER BY n) AS n_rank,
           r - min(r) OVER series AS r_excess, n - min(n) OVER series AS n_excess
    FROM pairs WHERE r IS NOT NULL AND n IS NOT NULL
    WINDOW series AS (PARTITION BY model_code, attribute_id)
)
SELECT model_code, attribute_id, count(*) AS paired_rows, count(DISTINCT r) AS distinct_raw,
       count(DISTINCT n) AS distinct_normalized,
       if(least(distinct_raw, distinct_normalized) > 1, corr(r_rank, n_rank), NULL) AS rank_correlation,
       if(least(distinct_raw, distinct_normalized) > 1, corr(r_excess, n_excess), NULL) AS linear_correlation,
       count(DISTINCT (r, n)) = distinct_raw AS raw_determines_normalized
FROM ranked GROUP BY model_code, attribute_id
