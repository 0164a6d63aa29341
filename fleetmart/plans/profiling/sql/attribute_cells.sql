-- One row per reading and attribute, with its raw and its normalised value.
-- uses: attributes
SELECT year(source_date)::INT AS data_year, upper(model_code) = 'MC1' AS in_cohort,
       unnest((SELECT list(attribute_id ORDER BY position) FROM attributes)) AS attribute_id,
       unnest(list_value(*COLUMNS('^r_\d+$'))) AS r, unnest(list_value(*COLUMNS('^n_\d+$'))) AS n
FROM smart_readings
