-- with: capacity
SELECT * FROM capacity_outlook
