-- Covariance and correlation of every two raw MC1 measures.
-- uses: cohort_readings
WITH cells AS (
    SELECT source_archive, source_file, source_row, measure[3:]::INT AS attribute_id, value
    FROM cohort_readings UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^r_\d+$')))
)
SELECT a.attribute_id AS attribute_a, b.attribute_id AS attribute_b,
       regr_count(a.value, b.value)::BIGINT AS paired_rows,
       covar_samp(a.value, b.value) AS covariance,
       if(regr_sxx(a.value, b.value) > 0 AND regr_syy(a.value, b.value) > 0, corr(a.value, b.value), NULL)
           AS correlation
FROM cells AS a JOIN cells AS b USING (source_archive, source_file, source_row)
WHERE a.attribute_id < b.attribute_id
GROUP BY ALL
