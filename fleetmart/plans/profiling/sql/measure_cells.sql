-- One row per reading and measure, nulls included.
SELECT source_archive, source_file, source_row, year(source_date)::INT AS data_year, model_code,
       upper(measure) AS variable, measure[3:]::INT AS attribute_id, value
FROM smart_readings UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^[nr]_\d+$')))
