-- The pickup dates of the clean trips.
-- uses: trip_clean_dedupe
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month, monthname(full_date) AS month_name,
       day(full_date)::INT AS day, dayofweek(full_date)::INT + 1 AS day_of_week, strftime(full_date, '%a') AS day_name,
       day_of_week IN (1, 7) AS is_weekend
FROM (SELECT DISTINCT tpep_pickup_datetime::DATE AS full_date FROM trip_clean_dedupe)
