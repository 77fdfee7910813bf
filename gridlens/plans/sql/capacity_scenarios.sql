-- with: capacity
SELECT * FROM capacity_scenarios
