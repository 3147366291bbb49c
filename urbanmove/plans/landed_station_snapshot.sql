-- Station payload of the newest snapshot (latest UTC staging date).
SELECT objectid, latitude, longitude, name FROM dc_bike_stations
WHERE CAST(timezone('UTC', ingested_at) AS DATE) =
      (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM dc_bike_stations)
