-- The MC1 failure labels per year.
SELECT year(failure_at)::INT AS failure_year, count(*) AS failure_events, count(DISTINCT disk_id) AS failed_disks,
       min(failure_at)::DATE AS first_failure_date, max(failure_at)::DATE AS last_failure_date
FROM drive_failures
WHERE upper(model_code) = 'MC1'
GROUP BY failure_year
