-- The typed telemetry table, apart from its load time.
-- uses: parsed_records
SELECT sha256(source_archive || '|' || source_file || '|' || source_row) AS silver_record_id,
       sha256(source_file || '|' || source_sha256) AS source_file_row_hash_key,
       disk_id, observation_date, model_code, measures['r_5'] AS r_5,
       array_to_string(list_transform(measure_list, lambda v: coalesce(v::VARCHAR, '')), ',') AS measure_values,
       source_archive, source_file, source_row, 'smart_raw' AS bronze_source_relation, source_date, source_sha256,
       ingested_at AS bronze_ingested_at
FROM smart_raw JOIN parsed_records USING (raw_record)
