-- Loaded months and rows per year, and in total.
-- uses: trip_ingestion_report
SELECT source_year, count(*) FILTER (r.success_entries > 0) AS loaded_months,
       sum(r.success_entries)::BIGINT AS success_entries, sum(logged_rows)::BIGINT AS logged_rows,
       sum(raw_rows)::BIGINT AS raw_rows, min(min_pickup) AS min_pickup, max(max_pickup) AS max_pickup
FROM trip_ingestion_report AS r
GROUP BY ROLLUP (source_year)
HAVING count(*) > 0
