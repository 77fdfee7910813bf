-- with: price_wind
SELECT min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CAST(round_even(CAST(avg(anomaly) FILTER (WHERE bin = 1) * 100 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS calm_anomaly_pct,
       CAST(round_even(CAST(avg(anomaly) FILTER (WHERE bin = 10) * 100 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS windy_anomaly_pct,
       CAST(round_even(CAST(avg(anomaly) FILTER (WHERE storm) * 100 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS storm_anomaly_pct,
       count(*) FILTER (WHERE storm) AS storm_days,
       CAST(round_even(CAST(avg(price) FILTER (WHERE bin = 1) - avg(price) FILTER (WHERE bin = 10) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS calm_minus_windy
FROM binned
