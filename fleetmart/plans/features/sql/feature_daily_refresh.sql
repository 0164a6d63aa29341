-- A full build's rows, set against the labels as they stood at the end of November 2019.
-- uses: sector_features, horizon_labels, labels_as_known
WITH earlier AS (SELECT * EXCLUDE (state) FROM labels_as_known WHERE state = 'november')
SELECT f.*, now.* EXCLUDE (smart_daily_key, ssd_key, observation_date), earlier.label_status AS previous_label_status,
       CASE WHEN f.observation_date > '2019-11-30' THEN 'INSERTED'
            WHEN now IS DISTINCT FROM earlier THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS row_change
FROM (SELECT smart_daily_key, ssd_key, observation_date, COLUMNS('^r_5') FROM sector_features) AS f
JOIN horizon_labels AS now ON now.smart_daily_key = f.smart_daily_key
LEFT JOIN earlier ON earlier.smart_daily_key = f.smart_daily_key
