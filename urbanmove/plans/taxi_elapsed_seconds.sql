-- Whole seconds from start to end of every staged taxi row.
SELECT 'dc_taxi' AS feed, record_id,
  CAST(epoch(try_strptime(destinationdatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                 '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S']))
     - epoch(try_strptime(origindatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                 '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S'])) AS BIGINT) AS duration_seconds
FROM dc_taxi
UNION ALL
SELECT 'ny_taxi', record_id,
  CAST(epoch(TRY_CAST(dropoff_datetime AS TIMESTAMP))
     - epoch(TRY_CAST(pickup_datetime AS TIMESTAMP)) AS BIGINT)
FROM ny_taxi
