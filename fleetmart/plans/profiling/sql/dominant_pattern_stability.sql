-- Each model's leading signature, against the year before and against MC1's.
-- uses: model_null_patterns
WITH leaders AS (SELECT * FROM model_null_patterns WHERE pattern_rank = 1)
SELECT own.data_year, own.model_code, own.null_pattern_id, own.model_percent, own.model_share_of_pattern,
       own.model_percent >= 80 AND own.model_share_of_pattern >= 80 AS strongly_associated,
       own.null_pattern_id <> earlier.null_pattern_id AS changed_since_previous_year,
       CASE WHEN cohort.data_year IS NOT NULL THEN coalesce(same.row_count, 0) END AS mc1_pattern_rows
FROM leaders AS own
LEFT JOIN leaders AS earlier ON earlier.model_code = own.model_code AND earlier.data_year = own.data_year - 1
LEFT JOIN leaders AS cohort ON cohort.model_code = 'MC1' AND cohort.data_year = own.data_year
LEFT JOIN model_null_patterns AS same
    ON same.data_year = own.data_year AND same.model_code = own.model_code
       AND same.null_pattern_id = cohort.null_pattern_id
