-- Each staged row as a raw record: JSON with sorted keys, and its hash.
WITH fields AS (
    SELECT *
    FROM (SELECT *, row_number() OVER () AS line FROM smart_staged)
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS('^(disk_id|ds|model|[nr]_\d+)$')))
),
records AS (
    SELECT source_archive, source_file, source_row, source_date,
           '{' || string_agg('"' || field || '":' || coalesce(to_json(nullif(text, ''))::VARCHAR, 'null'), ','
                             ORDER BY field) || '}' AS raw_record
    FROM fields
    GROUP BY line, source_archive, source_file, source_row, source_date
)
SELECT * EXCLUDE (raw_record), sha256(raw_record) AS source_sha256, raw_record FROM records
