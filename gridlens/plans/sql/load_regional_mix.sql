-- with: regional_mix
SELECT * FROM regional_mix
