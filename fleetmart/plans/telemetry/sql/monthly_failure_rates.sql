-- Exposure and failures per month and model.
-- uses: drive_events
SELECT date_trunc('month', seen)::DATE AS month_start, model_code,
       count(DISTINCT disk_id) FILTER (NOT failed) AS active_drives,
       count(DISTINCT (disk_id, seen)) FILTER (NOT failed) AS drive_days,
       count(*) FILTER (failed) AS failure_count, count(DISTINCT disk_id) FILTER (failed) AS failed_drives,
       100 * 365 * failed_drives / nullif(drive_days, 0) AS annualized_failure_percent
FROM drive_events
GROUP BY month_start, model_code
