-- All MC1 readings with the 44 measures that the model reports.
SELECT disk_id, observation_date, model_code, source_archive, source_file, source_row, source_date,
       COLUMNS('^[nr]_(?:1|5|9|12|170|171|172|173|174|180|183|184|187|188|194|195|196|197|198|199|206|211)$')
FROM smart_readings
WHERE upper(model_code) = 'MC1'
