-- The sets of readings that agree in drive, day and all measures.
-- uses: identified_readings
SELECT data_year, disk_id, model_code, observation_date, row_count,
       count(*) OVER (PARTITION BY data_year) AS exact_group_count
FROM (
    SELECT year(source_date)::INT AS data_year, disk_id, model_code, observation_date, COLUMNS('^[nr]_\d+$'),
           count(*) AS row_count
    FROM identified_readings GROUP BY ALL HAVING row_count > 1
)
