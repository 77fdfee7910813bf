-- with: price_wind
SELECT bin::INTEGER AS bin, CAST(round_even(CAST(avg(wind) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS wind, CAST(round_even(CAST(avg(anomaly) * 100 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS anomaly_pct,
       CAST(round_even(CAST(avg(price) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS price, count(*) AS days
FROM binned GROUP BY bin
