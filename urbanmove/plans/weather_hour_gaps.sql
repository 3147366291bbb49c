-- Hours of the quarter with no readable reading, per location seen in the feed.
WITH locs AS (SELECT DISTINCT location FROM weather_hist),
hours AS (
  SELECT location, CAST(h AS TIMESTAMP) AS missing_hour
  FROM locs, generate_series(TIMESTAMP '2017-01-01 00:00:00', TIMESTAMP '2017-03-31 23:00:00',
                             INTERVAL 1 HOUR) g(h)
), covered AS (
  SELECT DISTINCT location, try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS missing_hour
  FROM weather_hist
)
SELECT location, missing_hour FROM hours
EXCEPT
SELECT location, missing_hour FROM covered
