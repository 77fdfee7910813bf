-- with: storms
SELECT region_id, day, loss FROM storms
