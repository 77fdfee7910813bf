-- with: price
SELECT * FROM price
