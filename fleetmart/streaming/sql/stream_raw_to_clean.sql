-- Every raw record, typed, with the table that it is routed to.
-- uses: parsed_records
SELECT sha256(source_archive || '|' || source_file || '|' || source_row) AS silver_record_id, disk_id, model_code,
       observation_date, measures['r_5'] AS r_5,
       list_count([measures[name] FOR name IN map_keys(measures)
                   IF name[3:]::INT NOT IN (2, 3, 4, 6, 7, 8, 10, 11, 13, 189, 191, 193, 200, 204, 205, 207, 240)])::INT
           AS measure_count,
       if(measure_count = 0, 'QUARANTINE', 'CLEAN') AS destination
FROM smart_raw JOIN parsed_records USING (raw_record)
