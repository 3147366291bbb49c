-- The highest-record_id reading per exact (location, date_time) text.
SELECT location, date_time, record_id, totalsnow_cm, feelslikec, humidity, precipmm, tempc,
       visibility, windspeedkmph
FROM weather_hist
QUALIFY row_number() OVER (PARTITION BY location, date_time ORDER BY record_id DESC) = 1
