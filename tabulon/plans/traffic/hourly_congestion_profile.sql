-- Mean congestion severity per hour of day over clean traffic observations.
WITH valid AS (
  SELECT * FROM traffic_observations
  WHERE vehicle_type IN ('Car', 'Motorcycle', 'Bus')
    AND traffic_density IN ('Low', 'Medium', 'High')
    AND ts IS NOT NULL AND x_coord IS NOT NULL AND y_coord IS NOT NULL AND speed IS NOT NULL
),
clean AS (
  SELECT DISTINCT ON (obs_id) obs_id, ts, speed,
         CASE traffic_density WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END AS code
  FROM valid
),
scored AS (
  SELECT ts, round_even(100.0::DOUBLE * (0.6::DOUBLE * code / 2.0::DOUBLE
           + 0.4::DOUBLE * (1.0::DOUBLE - speed / nullif((SELECT max(speed) FROM valid), 0.0::DOUBLE)))
           * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS severity
  FROM clean
)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS observations,
       sum(CAST(round_even(severity * 100.0::DOUBLE, 0) AS BIGINT)) / count(severity) / 100.0::DOUBLE
         AS mean_severity
FROM scored GROUP BY 1
