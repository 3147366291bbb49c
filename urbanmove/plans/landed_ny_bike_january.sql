-- NY bike payload of the rows whose start time falls in January 2017.
SELECT * EXCLUDE (record_id, ingested_at, source_system) FROM ny_bike
WHERE TRY_CAST(starttime AS TIMESTAMP) >= TIMESTAMP '2017-01-01'
  AND TRY_CAST(starttime AS TIMESTAMP) < TIMESTAMP '2017-02-01'
