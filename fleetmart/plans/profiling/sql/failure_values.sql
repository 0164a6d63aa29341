-- One row per failure label and variable that it has a value for, as text.
SELECT *
FROM (
    SELECT source_archive, source_file, source_row, unnest([1, 2, 3, 4]) AS position,
           unnest(['DISK_ID', 'MODEL_CODE', 'FAILURE_DATE', 'FAILURE_AT']) AS variable,
           unnest([disk_id::VARCHAR, model_code, strftime(failure_at, '%Y-%m-%d'),
               strftime(failure_at, '%Y-%m-%d %H:00:00')])
               AS category
    FROM drive_failures
)
WHERE category IS NOT NULL
