-- The payment, rate and vendor codes of the clean trips, with what they stand for.
-- uses: trip_clean_dedupe
SELECT 'payment' AS dimension, payment_type AS code,
       CASE code WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                 WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END AS description
FROM trip_clean_dedupe
UNION
SELECT 'rate', ratecodeid AS code,
       CASE code WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
                 WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Null/unknown' ELSE 'Other' END
FROM trip_clean_dedupe WHERE code IS NOT NULL
UNION
SELECT 'vendor', vendorid AS code,
       CASE code WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
                 WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Other' END
FROM trip_clean_dedupe WHERE code IS NOT NULL
