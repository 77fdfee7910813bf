-- with: capacity
SELECT technology, year, basis, capacity_mw FROM capacity_actuals
