-- Every day from the first to the last reading or failure.
-- uses: clean_readings
WITH days AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT observation_date AS seen FROM clean_readings UNION ALL SELECT failure_at::DATE FROM drive_failures)
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month, strftime(full_date, '%b') AS month_name,
       weekofyear(full_date)::INT AS week_of_year, day(full_date)::INT AS day_of_month,
       isodow(full_date)::INT AS day_of_week, strftime(full_date, '%a') AS day_name, isodow(full_date) > 5 AS is_weekend
FROM days
