-- Each drive's observed life and failures.
-- uses: drive_events
SELECT disk_id, model_code,
       min(seen) FILTER (NOT failed) AS first_seen_date, max(seen) FILTER (NOT failed) AS last_seen_date,
       count(DISTINCT seen) FILTER (NOT failed) AS observed_days, min(seen) FILTER (failed) AS first_failure_date,
       count(*) FILTER (failed) AS failure_event_count, failure_event_count > 1 AS multiple_failures
FROM drive_events
GROUP BY disk_id, model_code
