-- Files, records and load times of the raw table per source day.
SELECT source_date, count(DISTINCT (source_archive, source_file)) AS file_count, count(*) AS row_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM smart_raw
GROUP BY source_date
