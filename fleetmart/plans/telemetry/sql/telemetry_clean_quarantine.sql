-- Every reading once, with the reason if it is quarantined.
-- uses: retained_readings
SELECT sha256(source_archive || '|' || source_file || '|' || source_row) AS silver_record_id,
       disk_id, observation_date, model_code, source_archive, source_file, source_row, source_date, r_5,
       array_to_string(list_transform(measure_list, lambda v: coalesce(v::VARCHAR, '')), ',') AS measure_values,
       year(source_date)::INT AS source_year,
       CASE WHEN list_count(measure_list) = 0 THEN 'ALL_SMART_ATTRIBUTES_NULL' END AS audit_reason
FROM retained_readings
