-- The trial build for January 2019 and the hundred least drive keys.
-- uses: sector_features, labels_as_known
SELECT * EXCLUDE (state)
FROM sector_features JOIN labels_as_known USING (smart_daily_key, ssd_key, observation_date)
WHERE state = 'trial' AND observation_date BETWEEN '2019-01-01' AND '2019-01-31'
QUALIFY dense_rank() OVER (ORDER BY ssd_key) <= 100
