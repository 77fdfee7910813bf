SELECT region_id, day, max(gust_ms) AS gust_ms FROM gust_days WHERE gust_ms IS NOT NULL GROUP BY region_id, day
