-- with: floods
SELECT region_id, day, loss FROM floods
