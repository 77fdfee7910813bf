-- with: price_wind
SELECT * FROM daily_pw
