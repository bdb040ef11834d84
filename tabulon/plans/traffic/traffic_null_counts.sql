-- Missing values per column as read and after strict recoding, each obs_id once.
WITH raw AS (SELECT DISTINCT ON (obs_id) * FROM traffic_observations),
rec AS (
  SELECT *, CASE WHEN vehicle_type IN ('Car', 'Motorcycle', 'Bus') THEN vehicle_type END AS vt,
         CASE WHEN traffic_density IN ('Low', 'Medium', 'High') THEN traffic_density END AS td
  FROM raw
),
inc AS (SELECT count(*) FILTER (WHERE ts IS NULL OR x_coord IS NULL OR y_coord IS NULL OR vt IS NULL
                                 OR speed IS NULL OR td IS NULL) AS n FROM rec)
SELECT column_name, missing_raw, missing_recoded, inc.n AS incomplete_rows FROM (
  SELECT 'obs_id' AS column_name, count(*) FILTER (WHERE obs_id IS NULL) AS missing_raw,
         count(*) FILTER (WHERE obs_id IS NULL) AS missing_recoded, 1 AS pos FROM rec
  UNION ALL SELECT 'ts', count(*) FILTER (WHERE ts IS NULL), count(*) FILTER (WHERE ts IS NULL), 2 FROM rec
  UNION ALL SELECT 'x_coord', count(*) FILTER (WHERE x_coord IS NULL),
                   count(*) FILTER (WHERE x_coord IS NULL), 3 FROM rec
  UNION ALL SELECT 'y_coord', count(*) FILTER (WHERE y_coord IS NULL),
                   count(*) FILTER (WHERE y_coord IS NULL), 4 FROM rec
  UNION ALL SELECT 'vehicle_type', count(*) FILTER (WHERE vehicle_type IS NULL),
                   count(*) FILTER (WHERE vt IS NULL), 5 FROM rec
  UNION ALL SELECT 'speed', count(*) FILTER (WHERE speed IS NULL),
                   count(*) FILTER (WHERE speed IS NULL), 6 FROM rec
  UNION ALL SELECT 'traffic_density', count(*) FILTER (WHERE traffic_density IS NULL),
                   count(*) FILTER (WHERE td IS NULL), 7 FROM rec
) c, inc ORDER BY pos
