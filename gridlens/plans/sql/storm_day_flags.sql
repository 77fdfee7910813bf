-- with: price_wind
SELECT * FROM storm_flags
