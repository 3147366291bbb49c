-- Per trip feed and distinct payload: the highest record_id and its copies.
SELECT 'dc_taxi' AS feed, max(record_id) AS record_id, count(*) AS copies FROM dc_taxi
GROUP BY fareamount, gratuityamount, totalamount, paymenttype, mileage, duration,
  origin_block_latitude, origin_block_longitude, destination_block_latitude,
  destination_block_longitude, origindatetime_tr, destinationdatetime_tr
UNION ALL
SELECT 'ny_taxi', max(record_id), count(*) FROM ny_taxi
GROUP BY pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude,
  dropoff_longitude, dropoff_latitude, passenger_count, trip_distance, fare_amount,
  tip_amount, total_amount, payment_type
UNION ALL
SELECT 'dc_bike', max(record_id), count(*) FROM dc_bike
GROUP BY duration, start_date, end_date, start_station_number, start_station,
  end_station_number, end_station, bike_number, member_type
UNION ALL
SELECT 'ny_bike', max(record_id), count(*) FROM ny_bike
GROUP BY tripduration, starttime, stoptime, start_station_id, start_station_name,
  start_station_latitude, start_station_longitude, end_station_id, end_station_name,
  end_station_latitude, end_station_longitude, bikeid, usertype, birth_year, gender,
  customer_plan
