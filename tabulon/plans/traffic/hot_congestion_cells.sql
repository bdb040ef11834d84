-- Grid cells where more than half of the clean observations have High density.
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
SELECT * FROM (
  SELECT round_even(x_coord * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS x_cell,
         round_even(y_coord * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS y_cell,
         count(*) AS observations,
         avg(CASE WHEN traffic_density = 'High' THEN 1 ELSE 0 END) AS high_share
  FROM clean GROUP BY 1, 2
) WHERE high_share > 0.5
