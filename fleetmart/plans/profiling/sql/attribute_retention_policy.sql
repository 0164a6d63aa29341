-- The years in which nobody, or no MC1 drive, reports each attribute, and what follows from that.
-- uses: attributes, attribute_cells
WITH years AS (
    SELECT attribute_id, data_year, count(coalesce(r, n)) AS reports,
           count(coalesce(r, n)) FILTER (in_cohort) AS by_cohort
    FROM attribute_cells GROUP BY ALL
)
SELECT attribute_id,
       coalesce(string_agg(data_year, ',' ORDER BY data_year) FILTER (reports = 0), '') AS absent_years,
       coalesce(string_agg(data_year, ',' ORDER BY data_year) FILTER (by_cohort = 0), '') AS mc1_absent_years,
       CASE WHEN coalesce(sum(reports), 0) = 0 THEN 'DROP_EVERYWHERE' WHEN sum(by_cohort) = 0 THEN 'DROP_FOR_MC1'
            ELSE 'KEEP' END AS policy
FROM attributes LEFT JOIN years USING (attribute_id)
GROUP BY attribute_id
