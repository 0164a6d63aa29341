-- What MC1 drives and other drives deliver of each attribute, per year.
-- uses: attribute_cells
WITH counts AS (
    SELECT data_year, attribute_id, count(*) FILTER (in_cohort) AS size,
           count(r) FILTER (in_cohort) AS r_filled, count(n) FILTER (in_cohort) AS n_filled,
           count(*) FILTER (in_cohort AND (r IS NULL) = (n IS NULL)) AS agreeing,
           count(r) FILTER (NOT in_cohort) AS r_other_count, count(n) FILTER (NOT in_cohort) AS n_other_count
    FROM attribute_cells GROUP BY ALL
)
SELECT data_year, attribute_id,
       size - r_filled AS r_null_count, r_filled AS r_non_null_count,
       100 * r_null_count / nullif(size, 0) AS r_null_percent,
       size - n_filled AS n_null_count, n_filled AS n_non_null_count,
       100 * n_null_count / nullif(size, 0) AS n_null_percent,
       agreeing AS same_missingness_count, 100 * agreeing / nullif(size, 0) AS same_missingness_percent,
       size > 0 AND agreeing = size AS missingness_always_matches, r_other_count, n_other_count,
       size > 0 AND r_filled = 0 AND r_other_count > 0 AS r_structurally_unavailable,
       size > 0 AND n_filled = 0 AND n_other_count > 0 AS n_structurally_unavailable
FROM counts
