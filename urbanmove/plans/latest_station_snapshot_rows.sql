-- The most recently staged snapshot row per exact objectid text.
SELECT objectid, latitude, longitude, name, record_id
FROM dc_bike_stations
QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY record_id DESC) = 1
