-- NY taxi payload of the rows whose pickup time falls in January 2017.
SELECT * EXCLUDE (record_id, ingested_at, source_system) FROM ny_taxi
WHERE TRY_CAST(pickup_datetime AS TIMESTAMP) >= TIMESTAMP '2017-01-01'
  AND TRY_CAST(pickup_datetime AS TIMESTAMP) < TIMESTAMP '2017-02-01'
