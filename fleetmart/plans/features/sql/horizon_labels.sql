-- The label of every cohort day.
-- uses: labels_as_known
SELECT * EXCLUDE (state) FROM labels_as_known WHERE state = 'complete'
