-- Every staged trip and weather row with its event time, date and hour.
WITH t AS (
  SELECT 'dc_taxi' AS feed, record_id,
    try_strptime(origindatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                 '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S']) AS event_ts FROM dc_taxi
  UNION ALL SELECT 'ny_taxi', record_id, TRY_CAST(pickup_datetime AS TIMESTAMP) FROM ny_taxi
  UNION ALL SELECT 'dc_bike', record_id,
    try_strptime(start_date, ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) FROM dc_bike
  UNION ALL SELECT 'ny_bike', record_id, TRY_CAST(starttime AS TIMESTAMP) FROM ny_bike
  UNION ALL SELECT 'weather_hist', record_id,
    try_strptime(date_time, '%Y-%m-%d %H:%M:%S') FROM weather_hist
)
SELECT feed, record_id, event_ts, CAST(event_ts AS DATE) AS date_id,
       CAST(hour(event_ts) AS INTEGER) AS hour_id
FROM t
