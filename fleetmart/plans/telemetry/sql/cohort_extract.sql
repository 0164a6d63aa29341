-- The clean MC1 readings.
-- uses: cohort_readings, clean_readings
SELECT * FROM cohort_readings SEMI JOIN clean_readings USING (source_archive, source_file, source_row)
