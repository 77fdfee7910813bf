-- with: capacity
SELECT technology, year, basis, CAST(round(CAST(capacity_mw / 1000.0 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS gw FROM capacity
