-- Neighbouring observation dates of a drive that are more than a day apart.
-- uses: identified_readings
SELECT disk_id, model_code,
       lag(observation_date) OVER (PARTITION BY disk_id, model_code ORDER BY observation_date) AS previous_date,
       observation_date AS next_date, (next_date - previous_date - 1)::INT AS missing_days
FROM identified_readings
QUALIFY missing_days > 0
