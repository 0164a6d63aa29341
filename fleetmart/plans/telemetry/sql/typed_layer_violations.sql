-- Every typed row with each rule that it breaks.
-- uses: retained_readings
WITH judged AS (
    SELECT 'smart_readings' AS table_name, source_archive, source_file, source_row,
           disk_id IS NULL AS NULL_DISK_ID, model_code IS NULL AS NULL_MODEL_CODE,
           observation_date IS NULL AS NULL_DATE,
           year(observation_date) <> year(source_date) AS DATE_OUT_OF_RANGE,
           observation_date <> source_date AS DATE_NOT_FILE_DATE,
           list_bool_or([list_count(measure_list[i:i + 1]) = 1 FOR i IN range(1, 68, 2)]) AS UNPAIRED_MEASURE
    FROM retained_readings
    UNION ALL
    SELECT 'drive_failures', source_archive, source_file, source_row, disk_id IS NULL, model_code IS NULL,
           failure_at IS NULL, failure_at::DATE NOT BETWEEN '2018-01-01' AND '2019-12-31', false, false
    FROM drive_failures
)
SELECT * EXCLUDE (broken)
FROM (UNPIVOT judged ON COLUMNS('^[A-Z_]+$') INTO NAME rule VALUE broken)
WHERE broken
