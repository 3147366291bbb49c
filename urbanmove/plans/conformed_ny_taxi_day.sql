-- NY taxi trips of 2017-01-15 after full-payload deduplication, conformed.
WITH parsed AS (
  SELECT *, TRY_CAST(pickup_datetime AS TIMESTAMP) AS t0,
         TRY_CAST(dropoff_datetime AS TIMESTAMP) AS t1
  FROM ny_taxi
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude,
                 dropoff_longitude, dropoff_latitude, passenger_count, trip_distance,
                 fare_amount, tip_amount, total_amount, payment_type
    ORDER BY record_id DESC) AS rn
  FROM parsed WHERE CAST(t0 AS DATE) = DATE '2017-01-15'
)
SELECT CAST(t0 AS DATE) AS date_id, CAST(hour(t0) AS INTEGER) AS hour_id,
  CAST(CASE source_system WHEN 'dc taxi' THEN 1 WHEN 'dc bike' THEN 1
       WHEN 'ny taxi' THEN 2 WHEN 'ny bike' THEN 2 END AS INTEGER) AS city_id,
  CASE WHEN regexp_full_match(passenger_count, '[0-9]+(\.0*)?')
       THEN CAST(split_part(passenger_count, '.', 1) AS INTEGER) END AS trip_passengers,
  CAST(TRY_CAST(trip_distance AS DECIMAL(18,4)) * 1.60934 AS DECIMAL(18,4)) AS trip_distance,
  CAST(epoch(t1) - epoch(t0) AS DECIMAL(18,4)) AS trip_duration,
  TRY_CAST(fare_amount AS DECIMAL(18,4)) AS trip_cost_fare,
  TRY_CAST(tip_amount AS DECIMAL(18,4)) AS trip_cost_tip,
  TRY_CAST(total_amount AS DECIMAL(18,4)) AS trip_cost_total,
  TRY_CAST(pickup_latitude AS DOUBLE) AS pickup_latitude,
  TRY_CAST(pickup_longitude AS DOUBLE) AS pickup_longitude,
  TRY_CAST(dropoff_latitude AS DOUBLE) AS dropoff_latitude,
  TRY_CAST(dropoff_longitude AS DOUBLE) AS dropoff_longitude,
  record_id AS staging_record_id
FROM ranked WHERE rn = 1
