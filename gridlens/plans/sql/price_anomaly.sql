-- with: price_wind
SELECT * FROM anomaly
