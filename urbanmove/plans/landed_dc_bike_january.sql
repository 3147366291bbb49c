-- DC bike payload of the rows whose start date text is in January 2017.
SELECT * EXCLUDE (record_id, ingested_at, source_system) FROM dc_bike
WHERE substr(start_date, 1, 4) = '2017' AND substr(start_date, 6, 2) = '01'
