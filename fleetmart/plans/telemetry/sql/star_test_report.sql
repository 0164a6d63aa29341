-- The twenty tests of a freshly built star, whose keys all resolve.
-- uses: clean_readings, cohort_extract, drive_dimension
WITH sources AS (
    SELECT 'fct_smart_daily_all' AS table_name, disk_id, model_code, observation_date AS seen, measure_list
    FROM clean_readings
    UNION ALL
    SELECT 'fct_smart_daily_mc1', disk_id, model_code, observation_date, list_value(*COLUMNS('^[nr]_\d+$'))
    FROM cohort_extract
    UNION ALL
    SELECT 'fct_failure_event_all', disk_id, model_code, failure_at::DATE, NULL FROM drive_failures
    UNION ALL
    SELECT 'fct_failure_event_mc1', disk_id, model_code, failure_at::DATE, NULL FROM drive_failures
    WHERE upper(model_code) = 'MC1'
),
facts AS (SELECT * FROM sources WHERE disk_id IS NOT NULL AND model_code IS NOT NULL AND seen IS NOT NULL),
findings AS (
    SELECT table_name, 'duplicate_drive_day' AS test FROM facts
    GROUP BY table_name, disk_id, model_code, seen HAVING count(*) > 1
    UNION ALL
    SELECT table_name, 'lost_rows' FROM sources WHERE disk_id IS NULL OR model_code IS NULL OR seen IS NULL
    UNION ALL
    SELECT table_name, 'no_measure' FROM facts WHERE list_count(measure_list) = 0
    UNION ALL
    SELECT table_name, 'unpaired_measure' FROM facts
    WHERE list_bool_or([list_count(measure_list[i:i + 1]) = 1 FOR i IN range(1, len(measure_list), 2)])
    UNION ALL
    SELECT 'dim_ssd', 'null_key' FROM drive_dimension WHERE ssd_key IS NULL
),
tests AS (
    SELECT table_name, unnest(names) AS test
    FROM (VALUES
        ('fct_smart_daily_all', ['duplicate_drive_day', 'orphan_key', 'lost_rows', 'no_measure', 'unpaired_measure']),
        ('fct_smart_daily_mc1',
         ['duplicate_drive_day', 'orphan_key', 'lost_rows', 'no_measure', 'unpaired_measure', 'other_model']),
        ('fct_failure_event_all', ['duplicate_drive_day', 'orphan_key', 'lost_rows']),
        ('fct_failure_event_mc1', ['duplicate_drive_day', 'orphan_key', 'lost_rows', 'other_model']),
        ('dim_ssd', ['null_key']),
        ('dim_date', ['date_gap'])
    ) AS listed (table_name, names)
)
SELECT tests.table_name, tests.test, count(findings.test) AS failures,
       CASE WHEN failures = 0 THEN 'PASS'
            WHEN tests.test = 'duplicate_drive_day' AND tests.table_name LIKE 'fct_failure%' THEN 'WARN'
            ELSE 'FAIL' END AS status
FROM tests LEFT JOIN findings ON findings.table_name = tests.table_name AND findings.test = tests.test
GROUP BY tests.table_name, tests.test
