-- The readings that have a retained measure.
-- uses: retained_readings
SELECT * FROM retained_readings WHERE list_count(measure_list) > 0
