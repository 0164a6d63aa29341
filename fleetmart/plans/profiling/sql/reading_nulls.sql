-- Each reading's null measures (its signature) and all its null columns (its combination).
-- uses: attributes
WITH listed AS (
    SELECT source_archive, source_file, source_row, year(source_date)::INT AS data_year, disk_id, model_code,
           (SELECT list(attribute_id ORDER BY position) FROM attributes) AS ids,
           list_value(*COLUMNS('^r_\d+$')) AS r, list_value(*COLUMNS('^n_\d+$')) AS n
    FROM smart_readings
)
SELECT * EXCLUDE (ids, r, n),
       flatten([if(r[i] IS NULL, ['R_' || ids[i]], []) || if(n[i] IS NULL, ['N_' || ids[i]], []) FOR i IN range(1, 52)])
           AS signature,
       if(disk_id IS NULL, ['DISK_ID'], []) || if(model_code IS NULL, ['MODEL_CODE'], []) || signature AS combination,
       [ids[i] FOR i IN range(1, 52) IF (r[i] IS NULL) <> (n[i] IS NULL)] AS split_attributes
FROM listed
