-- Deduplicated taxi trips with readable start times per feed, month and payment type.
WITH dc AS (
  SELECT DISTINCT * EXCLUDE (record_id, ingested_at, source_system) FROM dc_taxi
), ny AS (
  SELECT DISTINCT * EXCLUDE (record_id, ingested_at, source_system) FROM ny_taxi
), t AS (
  SELECT 'dc_taxi' AS feed, paymenttype AS payment_type,
    try_strptime(origindatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                 '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S']) AS ts FROM dc
  UNION ALL
  SELECT 'ny_taxi', payment_type, TRY_CAST(pickup_datetime AS TIMESTAMP) FROM ny
)
SELECT feed, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       payment_type, count(*) AS trips
FROM t WHERE ts IS NOT NULL
GROUP BY ALL
