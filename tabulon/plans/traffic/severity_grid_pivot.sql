-- Mean severity on a 20 x 20 grid of equal-width bins closed on the right.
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
b AS (SELECT min(x_coord) AS xlo, max(x_coord) AS xhi, min(y_coord) AS ylo, max(y_coord) AS yhi
      FROM valid),
scored AS (
  SELECT round_even(100.0::DOUBLE * (0.6::DOUBLE * density_code / 2.0::DOUBLE
           + 0.4::DOUBLE * (1.0::DOUBLE - speed / nullif((SELECT max(speed) FROM valid), 0.0::DOUBLE)))
           * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS severity,
         CAST(len(list_filter(range(1, 20),
              lambda i: b.xlo + i * ((b.xhi - b.xlo) / 20.0::DOUBLE) < x_coord)) AS INTEGER) AS x_bin,
         CAST(len(list_filter(range(1, 20),
              lambda i: b.ylo + i * ((b.yhi - b.ylo) / 20.0::DOUBLE) < y_coord)) AS INTEGER) AS y_bin
  FROM clean, b
)
SELECT x_bin, y_bin, count(*) AS observations, sum(CAST(round_even(severity * 100.0::DOUBLE, 0) AS BIGINT)) / count(severity) / 100.0::DOUBLE AS mean_severity
FROM scored GROUP BY 1, 2
