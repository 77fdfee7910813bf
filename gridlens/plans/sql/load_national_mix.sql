-- with: national_mix
SELECT * FROM national_mix
