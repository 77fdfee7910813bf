-- with: national_intensity
SELECT * FROM national_intensity
