-- The labels of the cohort days under three states of knowledge: all data, the context of a
-- trial build for January 2019, and the data up to the end of November 2019.
-- uses: cohort_days, failure_event_fact
WITH states (state, days_until, failures_until) AS (
    VALUES ('complete', DATE 'infinity', DATE 'infinity'),
           ('trial', DATE '2019-03-02', DATE 'infinity'),
           ('november', DATE '2019-11-30', DATE '2019-11-30')
),
dated AS (
    SELECT state, smart_daily_key, ssd_key, observation_date,
           (SELECT min(failure_date) FROM failure_event_fact AS f
            WHERE f.ssd_key = d.ssd_key AND failure_date <= failures_until) AS first_failure_date,
           max(observation_date) OVER (PARTITION BY state, ssd_key) AS last_seen_date
    FROM cohort_days AS d JOIN states ON observation_date <= days_until
)
SELECT *, (first_failure_date - observation_date)::INT AS days_to_failure,
       CASE WHEN days_to_failure < 0 THEN 'POST_FAILURE'
            WHEN days_to_failure = 0 THEN 'SAME_DAY_FAILURE'
            WHEN days_to_failure BETWEEN 1 AND 30 THEN 'POSITIVE'
            WHEN last_seen_date >= observation_date + 30 THEN 'NEGATIVE'
            ELSE 'CENSORED' END AS label_status,
       CASE label_status WHEN 'POSITIVE' THEN 1 WHEN 'NEGATIVE' THEN 0 END AS target_30d
FROM dated
