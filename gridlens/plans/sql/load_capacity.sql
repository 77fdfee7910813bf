-- with: capacity
SELECT * FROM capacity
