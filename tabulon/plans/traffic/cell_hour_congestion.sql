-- Volume, severity, High share, large-vehicle share and speed per grid cell and hour.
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
scored AS (SELECT *, round_even(100.0::DOUBLE * (0.6::DOUBLE * density_code / 2.0::DOUBLE
           + 0.4::DOUBLE * (1.0::DOUBLE - speed / nullif((SELECT max(speed) FROM valid), 0.0::DOUBLE)))
           * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS severity FROM clean)
SELECT round_even(x_coord * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS x_cell,
       round_even(y_coord * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS y_cell,
       CAST(hour(ts) AS INTEGER) AS hour, count(*) AS observations,
       sum(CAST(round_even(severity * 100.0::DOUBLE, 0) AS BIGINT)) / count(severity) / 100.0::DOUBLE AS mean_severity,
       avg(CASE WHEN traffic_density = 'High' THEN 1 ELSE 0 END) AS high_share,
       avg(CASE WHEN vehicle_type IN ('Car', 'Bus') THEN 1 ELSE 0 END) AS large_share,
       avg(speed) AS mean_speed
FROM scored GROUP BY 1, 2, 3
