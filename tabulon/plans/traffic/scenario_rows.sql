-- The three what-if scenarios anchored on the mean, 90th and 10th coordinate percentiles.
WITH valid AS (
  SELECT * FROM traffic_observations
  WHERE vehicle_type IN ('Car', 'Motorcycle', 'Bus')
    AND traffic_density IN ('Low', 'Medium', 'High')
    AND ts IS NOT NULL AND x_coord IS NOT NULL AND y_coord IS NOT NULL AND speed IS NOT NULL
),
clean AS (
  SELECT DISTINCT ON (obs_id) obs_id, ts, x_coord, y_coord, vehicle_type, speed, traffic_density,
         CAST(CASE traffic_density WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END AS INTEGER)
           AS density_code
  FROM valid
),
s AS (SELECT avg(x_coord) AS xm, avg(y_coord) AS ym,
             quantile_cont(x_coord, 0.1) AS x10, quantile_cont(x_coord, 0.9) AS x90,
             quantile_cont(y_coord, 0.1) AS y10, quantile_cont(y_coord, 0.9) AS y90 FROM clean)
SELECT 1 AS scenario, xm AS x_coord, ym AS y_coord, 8 AS hour, 1 AS weekday, 1 AS rush_hour,
       0.4::DOUBLE AS large_share, 'Car' AS vehicle_type FROM s
UNION ALL SELECT 2, x90, y90, 15, 6, 0, 0.3::DOUBLE, 'Motorcycle' FROM s
UNION ALL SELECT 3, x10, y10, 23, 2, 0, 0.2::DOUBLE, 'Car' FROM s
