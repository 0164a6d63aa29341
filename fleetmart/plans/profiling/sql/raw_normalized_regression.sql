-- The regression of each attribute's normalised value on its raw value, per year.
-- uses: attribute_cells
WITH fits AS (
    SELECT data_year, attribute_id, regr_count(n, r)::BIGINT AS paired_rows, covar_samp(n, r) AS covariance,
           corr(n, r) AS pearson, regr_slope(n, r) AS gradient, regr_intercept(n, r) AS offset_at_zero,
           count(DISTINCT r) FILTER (n IS NOT NULL) > 1 AS r_varies,
           count(DISTINCT n) FILTER (r IS NOT NULL) > 1 AS n_varies
    FROM attribute_cells GROUP BY ALL
)
SELECT data_year, attribute_id, paired_rows, covariance, if(r_varies AND n_varies, pearson, NULL) AS correlation,
       if(r_varies, gradient, NULL) AS slope, if(r_varies, offset_at_zero, NULL) AS intercept,
       CASE sign(round(correlation, 13)) WHEN 1 THEN 'INCREASE_TOGETHER' WHEN -1 THEN 'MOVE_OPPOSITELY'
            ELSE 'NO_LINEAR_RELATIONSHIP' END AS direction
FROM fits
