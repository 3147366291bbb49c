-- Calendar attributes of every day of 2016-2021.
SELECT CAST(d AS DATE) AS id, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
  CAST(day(d) AS INTEGER) AS day_of_month, CAST(week(d) AS INTEGER) AS week,
  CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(year(d) AS INTEGER) AS year
FROM generate_series(DATE '2016-01-01', DATE '2021-12-31', INTERVAL 1 DAY) g(d)
