-- Count, mean, sample std, min, quartiles and max of coordinates and speed as received.
WITH raw AS (SELECT DISTINCT ON (obs_id) * FROM traffic_observations),
long AS (
  SELECT 'x_coord' AS column_name, x_coord AS value FROM raw
  UNION ALL SELECT 'y_coord', y_coord FROM raw
  UNION ALL SELECT 'speed', speed FROM raw
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
