-- with: price, weather, storms
daily_pw AS (
  SELECT p.day, p.price, w.wind FROM
    (SELECT CAST((period_start_utc AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London' AS DATE) AS day,
            avg(price_p_kwh::DOUBLE) AS price FROM price GROUP BY 1) p
  JOIN (SELECT CAST(hour_start_utc AS DATE) AS day, avg(wind_speed_100m::DOUBLE) AS wind
        FROM weather WHERE wind_speed_100m IS NOT NULL GROUP BY 1) w USING (day)
),
storm_flags AS (
  SELECT d.day, coalesce(h.n, 0) >= 3 AS storm FROM daily_pw d
  LEFT JOIN (SELECT g.day, count(DISTINCT g.region_id) AS n FROM gust_days g JOIN gust_q q USING (region_id)
             WHERE g.gust_ms > q.g98 GROUP BY g.day) h USING (day)
),
anomaly AS (
  SELECT day, price / avg(price) OVER (PARTITION BY year(day), month(day)) - 1 AS anomaly FROM daily_pw
),
binned AS (
  SELECT d.day, d.price, d.wind, a.anomaly, s.storm,
         1 + len(list_filter(e.edges, lambda x: x < d.wind)) AS bin
  FROM daily_pw d JOIN anomaly a USING (day) JOIN storm_flags s USING (day),
       (SELECT quantile_cont(wind, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM daily_pw) e
)
