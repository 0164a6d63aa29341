-- The typed table after one run on the raw table and two on the reloaded one.
-- uses: raw_reload_merge, parsed_records
WITH writes AS (
    SELECT *, 1 AS run FROM smart_raw
    UNION ALL BY NAME
    SELECT * EXCLUDE (action), 2 AS run FROM raw_reload_merge
    WHERE ingested_at > (SELECT coalesce(max(ingested_at), '-infinity') FROM smart_raw)
)
SELECT sha256(source_archive || '|' || source_file || '|' || source_row) AS silver_record_id,
       disk_id, model_code, observation_date,
       measures['r_5'] AS r_5, measures['r_12'] AS r_12, measures['r_194'] AS r_194,
       list_count(measure_list)::INT AS measure_count, source_sha256, ingested_at AS bronze_ingested_at,
       run AS written_by_run
FROM writes JOIN parsed_records USING (raw_record)
QUALIFY run = max(run) OVER (PARTITION BY source_archive, source_file, source_row)
