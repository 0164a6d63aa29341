-- The days on which reallocated sectors or link errors are higher than on the last day with a value.
-- uses: identified_readings
WITH days AS (
    SELECT disk_id, model_code, upper(counter) AS variable, observation_date, max(value) AS value
    FROM identified_readings UNPIVOT (value FOR counter IN (r_5, r_199))
    GROUP BY ALL
)
SELECT * EXCLUDE (value), lag(observation_date) OVER series AS previous_date, lag(value) OVER series AS previous_value,
       value AS current_value, value - previous_value AS increase
FROM days
WINDOW series AS (PARTITION BY disk_id, model_code, variable ORDER BY observation_date)
QUALIFY increase > 0
