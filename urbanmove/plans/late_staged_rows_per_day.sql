-- Per feed and event date: rows, late rows and the staging time span.
WITH t AS (
  SELECT 'dc_taxi' AS feed, ingested_at,
    try_strptime(origindatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                 '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S']) AS ts FROM dc_taxi
  UNION ALL SELECT 'ny_taxi', ingested_at, TRY_CAST(pickup_datetime AS TIMESTAMP) FROM ny_taxi
  UNION ALL SELECT 'dc_bike', ingested_at,
    try_strptime(start_date, ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) FROM dc_bike
  UNION ALL SELECT 'ny_bike', ingested_at, TRY_CAST(starttime AS TIMESTAMP) FROM ny_bike
  UNION ALL SELECT 'weather_hist', ingested_at,
    try_strptime(date_time, '%Y-%m-%d %H:%M:%S') FROM weather_hist
), d AS (
  SELECT feed, CAST(ts AS DATE) AS event_date, ingested_at,
         min(ingested_at) OVER (PARTITION BY feed, CAST(ts AS DATE)) AS first_at
  FROM t WHERE ts IS NOT NULL
)
SELECT feed, event_date, count(*) AS rows,
  count(*) FILTER (WHERE ingested_at > first_at + INTERVAL 24 HOUR) AS late_rows,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  count(*) FILTER (WHERE ingested_at > first_at + INTERVAL 24 HOUR) > 0 AS needs_reload
FROM d GROUP BY feed, event_date
