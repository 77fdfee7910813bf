-- with: periods
SELECT * FROM periods
