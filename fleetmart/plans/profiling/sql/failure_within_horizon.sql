-- The MC1 readings with enough follow-up, and whether any failure follows within 30 days.
WITH failures AS (SELECT disk_id, failure_at::DATE AS failed FROM drive_failures WHERE upper(model_code) = 'MC1')
SELECT source_archive, source_file, source_row, year(source_date)::INT AS data_year, disk_id, model_code,
       observation_date,
       (EXISTS (SELECT 1 FROM failures AS f
                WHERE f.disk_id = r.disk_id AND failed - observation_date BETWEEN 1 AND 30))::INT AS target_30d
FROM smart_readings AS r
WHERE upper(model_code) = 'MC1' AND year(observation_date) = year(source_date)
  AND observation_date + 30 <= (SELECT max(failed) FROM failures WHERE year(failed) = year(source_date))
