-- Population z-scores of position and PM2.5 over clean readings with a PM2.5 value.
WITH parsed AS (
  SELECT *, CASE
      WHEN regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
        THEN try_cast(substr(ts_text, 1, 10) || ' ' || substr(ts_text, 12, 8) AS TIMESTAMP)
      WHEN regexp_matches(ts_text, '^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$')
        THEN try_cast(replace(substr(ts_text, 1, 10), '/', '-') || ' ' || substr(ts_text, 12, 5)
                      || ':00' AS TIMESTAMP)
    END AS ts
  FROM air_readings
),
clean AS (
  SELECT DISTINCT ON (reading_id) reading_id, ts, x_coord, y_coord,
         CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed
  FROM parsed WHERE ts IS NOT NULL
),
v AS (SELECT * FROM clean WHERE pm25 IS NOT NULL),
s AS (SELECT avg(x_coord) AS mx, stddev_pop(x_coord) AS sx, avg(y_coord) AS my,
             stddev_pop(y_coord) AS sy, avg(pm25) AS mp, stddev_pop(pm25) AS sp FROM v)
SELECT reading_id,
       CASE WHEN sx = 0 THEN 0.0 ELSE (x_coord - mx) / sx END AS z_x,
       CASE WHEN sy = 0 THEN 0.0 ELSE (y_coord - my) / sy END AS z_y,
       CASE WHEN sp = 0 THEN 0.0 ELSE (pm25 - mp) / sp END AS z_pm25
FROM v, s
