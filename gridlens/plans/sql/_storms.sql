gust_q AS (SELECT region_id, quantile_cont(gust_ms, 0.98) AS g98 FROM gust_days WHERE gust_ms IS NOT NULL GROUP BY region_id),
storms AS (
  SELECT * FROM (
    SELECT d.region_id, d.day, p.properties * pow(greatest(d.gust_ms / q.g98 - 1, 0), 3) AS loss
    FROM (SELECT region_id, day, max(gust_ms) AS gust_ms FROM gust_days WHERE gust_ms IS NOT NULL GROUP BY region_id, day) d
    JOIN gust_q q USING (region_id) JOIN insured_portfolio p USING (region_id)) WHERE loss > 0
)
