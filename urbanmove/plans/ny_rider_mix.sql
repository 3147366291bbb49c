-- Deduplicated NY bike trips per start month, user type and gender.
WITH d AS (
  SELECT DISTINCT * EXCLUDE (record_id, ingested_at, source_system) FROM ny_bike
), t AS (SELECT *, TRY_CAST(starttime AS TIMESTAMP) AS ts FROM d)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, usertype,
       gender, count(*) AS trips, count(birth_year) AS with_birth_year
FROM t WHERE ts IS NOT NULL
GROUP BY ALL
