-- The clean traffic table: one row per obs_id, strict categories, no missing values.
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
)
SELECT obs_id, ts, x_coord, y_coord, vehicle_type, speed, traffic_density, density_code FROM clean
