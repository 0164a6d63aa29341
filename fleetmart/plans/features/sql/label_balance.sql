-- Rows and drives per year and label status.
-- uses: horizon_labels
SELECT year(observation_date)::INT AS observation_year, label_status, count(*) AS row_count,
       count(DISTINCT ssd_key) AS drive_count
FROM horizon_labels
GROUP BY ALL
