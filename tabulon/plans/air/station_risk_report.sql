-- Per-station PM2.5 level, exceedance share, risk, trend and weather.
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
),
scored AS (SELECT *, 0.3::DOUBLE * ((temperature - (SELECT min(temperature) FROM clean))
         / nullif((SELECT max(temperature) FROM clean) - (SELECT min(temperature) FROM clean), 0.0::DOUBLE))
       + 0.4::DOUBLE * humidity / 100.0::DOUBLE
       + 0.3::DOUBLE * (1.0::DOUBLE - wind_speed / nullif((SELECT max(wind_speed) FROM clean), 0.0::DOUBLE)) AS weather_index FROM clean),
per AS (
  SELECT x_coord, y_coord, count(*) AS readings, avg(pm25) AS mean_pm25,
         avg(CAST(pm25 > 50.0 AS INTEGER)) AS exceed_share, avg(weather_index) AS mean_weather_index
  FROM scored GROUP BY x_coord, y_coord
)
SELECT p.x_coord, p.y_coord, p.readings, p.mean_pm25, p.exceed_share,
       0.7::DOUBLE * p.mean_pm25 + 0.3::DOUBLE * p.exceed_share AS risk,
       CASE WHEN t.n = 24 THEN t.slope END AS trend, p.mean_weather_index
FROM per p LEFT JOIN trend t USING (x_coord, y_coord)
