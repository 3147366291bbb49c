-- Weather payload of both cities for 2017-01-01 to 2017-01-03.
SELECT * EXCLUDE (record_id, ingested_at, source_system) FROM weather_hist
WHERE location IN ('washington-dc', 'new-york')
  AND CAST(try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS DATE)
      BETWEEN DATE '2017-01-01' AND DATE '2017-01-03'
