-- The readings that name their drive and day.
SELECT * FROM smart_readings WHERE disk_id IS NOT NULL AND model_code IS NOT NULL AND observation_date IS NOT NULL
