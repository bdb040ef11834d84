-- Time, rush-hour, grid-cell and large-vehicle-share features of clean observations.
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
feats AS (
  SELECT obs_id, vehicle_type, density_code,
         CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
         CAST(CASE WHEN hour(ts) IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS INTEGER) AS rush_hour,
         round_even(x_coord * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS x_cell,
         round_even(y_coord * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS y_cell
  FROM clean
)
SELECT obs_id, hour, weekday, rush_hour, x_cell, y_cell, density_code,
       avg(CASE WHEN vehicle_type IN ('Car', 'Bus') THEN 1 ELSE 0 END)
         OVER (PARTITION BY x_cell, y_cell, hour) AS large_share
FROM feats
