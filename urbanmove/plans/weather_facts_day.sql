-- Weather facts of 2017-01-15 without ids: latest reading per location and hour.
WITH day_rows AS (
  SELECT *, try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS t
  FROM weather_hist
), latest AS (
  SELECT * FROM day_rows WHERE CAST(t AS DATE) = DATE '2017-01-15'
  QUALIFY row_number() OVER (PARTITION BY location, date_time ORDER BY record_id DESC) = 1
)
SELECT CAST(t AS DATE) AS date_id, CAST(hour(t) AS INTEGER) AS hour_id,
  CAST(CASE location WHEN 'washington-dc' THEN 1 WHEN 'new-york' THEN 2 END AS INTEGER) AS city_id,
  TRY_CAST(totalsnow_cm AS DECIMAL(18,4)) AS totalsnow_cm,
  TRY_CAST(feelslikec AS DECIMAL(18,4)) AS feelslikec,
  TRY_CAST(humidity AS DECIMAL(18,4)) AS humidity,
  TRY_CAST(precipmm AS DECIMAL(18,4)) AS precipmm,
  TRY_CAST(tempc AS DECIMAL(18,4)) AS tempc,
  TRY_CAST(visibility AS DECIMAL(18,4)) AS visibility,
  TRY_CAST(windspeedkmph AS DECIMAL(18,4)) AS windspeedkmph
FROM latest
