-- The location dimension.
SELECT locationid AS location_key, locationid, nullif(borough, '') AS borough, nullif(zone_name, '') AS zone_name,
       nullif(service_zone, '') AS service_zone
FROM taxi_zones
