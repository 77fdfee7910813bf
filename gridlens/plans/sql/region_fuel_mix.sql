-- with: region_summary
SELECT * FROM region_fuel_mix
