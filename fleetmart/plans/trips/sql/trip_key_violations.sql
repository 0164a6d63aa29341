-- Unknown zones and unlabelled codes in the raw trips.
SELECT column_name, bad_value, if(column_name LIKE '%locationid', 'ORPHAN_KEY', 'UNKNOWN_CODE') AS rule,
       count(*) AS row_count, count(DISTINCT _source_file) AS file_count
FROM taxi_trips UNPIVOT (bad_value FOR column_name IN (pulocationid, dolocationid, vendorid, ratecodeid, payment_type))
WHERE CASE column_name WHEN 'vendorid' THEN bad_value NOT IN (1, 2, 6, 7)
                       WHEN 'ratecodeid' THEN bad_value NOT IN (1, 2, 3, 4, 5, 6, 99)
                       WHEN 'payment_type' THEN bad_value NOT BETWEEN 0 AND 6
                       ELSE bad_value NOT IN (SELECT locationid FROM taxi_zones) END
GROUP BY ALL
