-- The typed failure table, apart from its load time.
WITH texts AS (
    SELECT *, from_json(if(json_valid(raw_record), raw_record, '{}'), '"MAP(VARCHAR, VARCHAR)"') AS fields
    FROM failure_raw
)
SELECT sha256(source_archive || '|' || source_file || '|' || source_row) AS silver_record_id,
       sha256(source_file || '|' || source_sha256) AS source_file_row_hash_key,
       CASE WHEN regexp_full_match(fields['disk_id'], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(TRY_CAST(fields['disk_id'] AS DECIMAL(38, 0)) AS BIGINT) END AS disk_id,
       nullif(trim(fields['model'], ' '), '') AS model_code,
       CASE WHEN regexp_full_match(fields['failure_time'],
                                   ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)? *')
            THEN TRY_CAST(trim(fields['failure_time']) AS TIMESTAMP) END AS failure_at,
       failure_at::DATE AS failure_date,
       source_archive, source_file, source_row, 'failure_raw' AS bronze_source_relation, source_date, source_sha256,
       ingested_at AS bronze_ingested_at
FROM texts
