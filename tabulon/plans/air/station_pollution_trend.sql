-- Slope of each station's last 24 PM2.5 values against positions 0-23.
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
trend AS (
  SELECT x_coord, y_coord, count(*) AS n,
         regr_slope(pm25, CAST(24 - rn AS DOUBLE)) AS slope
  FROM (SELECT x_coord, y_coord, pm25,
               row_number() OVER (PARTITION BY x_coord, y_coord ORDER BY ts DESC, reading_id DESC) AS rn
        FROM clean WHERE pm25 IS NOT NULL)
  WHERE rn <= 24 GROUP BY x_coord, y_coord
)
SELECT c.x_coord, c.y_coord, count(c.pm25) AS readings,
       CASE WHEN any_value(t.n) = 24 THEN any_value(t.slope) END AS trend
FROM clean c LEFT JOIN trend t USING (x_coord, y_coord)
GROUP BY c.x_coord, c.y_coord
