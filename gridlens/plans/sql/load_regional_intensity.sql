-- with: regional_intensity
SELECT * FROM regional_intensity
