-- The failures per day.
SELECT failure_at::DATE AS failure_date, count(*) AS event_count
FROM drive_failures
WHERE failure_at IS NOT NULL
GROUP BY failure_date
