-- Clean readings: parsed time, one row per reading_id, NaN measures as NULL.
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
)
SELECT * FROM clean
