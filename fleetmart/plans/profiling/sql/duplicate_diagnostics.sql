-- The extent of the three identity problems per year.
-- uses: daily_grain_duplicates, identical_reading_sets
WITH ids AS (
    SELECT data_year, count(*) AS distinct_disk_ids, count(*) FILTER (models > 1) AS cross_model_disk_ids,
           max(models) AS max_models_per_disk_id
    FROM (SELECT year(source_date)::INT AS data_year, disk_id, count(DISTINCT model_code) AS models
          FROM smart_readings GROUP BY ALL)
    GROUP BY data_year
),
collisions AS (
    SELECT data_year, count(*) AS collision_groups, sum(row_count)::BIGINT AS collision_rows,
           sum(row_count - 1)::BIGINT AS collision_excess_rows, max(row_count) AS largest_collision
    FROM daily_grain_duplicates GROUP BY data_year
),
identical AS (
    SELECT data_year, count(*) AS exact_groups, sum(row_count)::BIGINT AS exact_rows,
           sum(row_count - 1)::BIGINT AS exact_excess_rows, max(row_count) AS largest_exact_group
    FROM identical_reading_sets GROUP BY data_year
)
SELECT coalesce(COLUMNS(*), 0) FROM ids LEFT JOIN collisions USING (data_year) LEFT JOIN identical USING (data_year)
