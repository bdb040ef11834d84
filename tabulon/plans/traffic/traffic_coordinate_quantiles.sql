-- Mean and interpolated 10th, 50th and 90th percentiles of clean coordinates.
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
             quantile_cont(x_coord, 0.1) AS x10, quantile_cont(x_coord, 0.5) AS x50,
             quantile_cont(x_coord, 0.9) AS x90, quantile_cont(y_coord, 0.1) AS y10,
             quantile_cont(y_coord, 0.5) AS y50, quantile_cont(y_coord, 0.9) AS y90 FROM clean)
SELECT 'mean' AS statistic, xm AS x_value, ym AS y_value FROM s
UNION ALL SELECT 'p10', x10, y10 FROM s
UNION ALL SELECT 'p50', x50, y50 FROM s
UNION ALL SELECT 'p90', x90, y90 FROM s
