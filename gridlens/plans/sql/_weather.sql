-- with: latest
weather AS (
  SELECT * FROM (
    SELECT try_cast(h.t AS TIMESTAMP) AS hour_start_utc, w.position::TINYINT AS point_id,
           CAST(CAST(h.w AS DECIMAL(38, 9)) AS DECIMAL(4, 1)) AS wind_speed_100m,
           CAST(round(CAST(h.s AS DECIMAL(38, 9)), 0) AS SMALLINT) AS solar_radiation,
           CAST(CAST(h.c AS DECIMAL(38, 9)) AS DECIMAL(4, 1)) AS temperature_c,
           l.window_start, l.window_end
    FROM weather_feed w JOIN latest l ON l.file_id = w.file_id AND l.source = 'weather',
         LATERAL (SELECT unnest(w.hourly.time) AS t, unnest(w.hourly.wind_speed_100m) AS w,
                         unnest(w.hourly.shortwave_radiation) AS s, unnest(w.hourly.temperature_2m) AS c) AS h)
  WHERE hour_start_utc >= window_start AND hour_start_utc < window_end
    AND NOT (wind_speed_100m IS NULL AND solar_radiation IS NULL AND temperature_c IS NULL)
)
