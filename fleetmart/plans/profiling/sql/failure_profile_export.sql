-- The failure labels per combination of null variables.
SELECT to_json(names)::VARCHAR AS null_columns, len(names)::INT AS null_column_count, count(*) AS record_count
FROM (
    SELECT if(disk_id IS NULL, ['DISK_ID'], []) || if(model_code IS NULL, ['MODEL_CODE'], [])
           || if(failure_at IS NULL, ['FAILURE_DATE', 'FAILURE_AT'], []) AS names
    FROM drive_failures
)
GROUP BY ALL
