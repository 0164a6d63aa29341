-- The load log against the raw table, per month.
WITH logged AS (
    SELECT source_year, source_month, source_file, count(*) AS entries, sum(row_count) AS claimed
    FROM trip_load_log WHERE status = 'SUCCESS' GROUP BY ALL
),
loaded AS (
    SELECT _source_year AS source_year, _source_month AS source_month, _source_file AS source_file, count(*) AS held,
           min(tpep_pickup_datetime) AS earliest, max(tpep_pickup_datetime) AS latest
    FROM taxi_trips GROUP BY ALL
)
SELECT source_year, source_month, coalesce(sum(entries), 0)::BIGINT AS success_entries,
       coalesce(sum(claimed), 0)::BIGINT AS logged_rows, count(held) AS raw_files,
       coalesce(sum(held), 0)::BIGINT AS raw_rows, min(earliest) AS min_pickup, max(latest) AS max_pickup,
       count(*) FILTER (coalesce(claimed, 0) <> coalesce(held, 0)) AS mismatched_files
FROM logged FULL JOIN loaded USING (source_year, source_month, source_file)
GROUP BY ALL
