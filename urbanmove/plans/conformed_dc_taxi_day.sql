-- DC taxi trips of 2017-01-15 after full-payload deduplication, conformed.
WITH parsed AS (
  SELECT *,
    try_strptime(origindatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                                     '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S']) AS t0,
    try_strptime(destinationdatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                                          '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S']) AS t1
  FROM dc_taxi
), day_rows AS (
  SELECT * FROM parsed WHERE CAST(t0 AS DATE) = DATE '2017-01-15'
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY fareamount, gratuityamount, totalamount, paymenttype, mileage, duration,
                 origin_block_latitude, origin_block_longitude, destination_block_latitude,
                 destination_block_longitude, origindatetime_tr, destinationdatetime_tr
    ORDER BY record_id DESC) AS rn
  FROM day_rows
), kept AS (
  SELECT *, TRY_CAST(origin_block_latitude AS DOUBLE) AS la1,
         TRY_CAST(origin_block_longitude AS DOUBLE) AS lo1,
         TRY_CAST(destination_block_latitude AS DOUBLE) AS la2,
         TRY_CAST(destination_block_longitude AS DOUBLE) AS lo2
  FROM ranked WHERE rn = 1
)
SELECT CAST(t0 AS DATE) AS date_id, CAST(hour(t0) AS INTEGER) AS hour_id,
  CAST(CASE source_system WHEN 'dc taxi' THEN 1 WHEN 'dc bike' THEN 1
       WHEN 'ny taxi' THEN 2 WHEN 'ny bike' THEN 2 END AS INTEGER) AS city_id,
  CAST(NULL AS INTEGER) AS trip_passengers,
  CAST(CASE WHEN la1 IS NULL OR lo1 IS NULL OR la2 IS NULL OR lo2 IS NULL THEN NULL
            WHEN la1 = la2 AND lo1 = lo2 THEN 0
            ELSE degrees(acos(greatest(-1.0, least(1.0,
                 sin(radians(la1)) * sin(radians(la2))
                 + cos(radians(la1)) * cos(radians(la2)) * cos(radians(lo1 - lo2))))))
                 * 60 * 1.1515 * 1.609344 END AS DECIMAL(18,4)) AS trip_distance,
  CAST(epoch(t1) - epoch(t0) AS DECIMAL(18,4)) AS trip_duration,
  TRY_CAST(fareamount AS DECIMAL(18,4)) AS trip_cost_fare,
  TRY_CAST(gratuityamount AS DECIMAL(18,4)) AS trip_cost_tip,
  TRY_CAST(totalamount AS DECIMAL(18,4)) AS trip_cost_total,
  la1 AS pickup_latitude, lo1 AS pickup_longitude, la2 AS dropoff_latitude,
  lo2 AS dropoff_longitude, record_id AS staging_record_id
FROM kept
