-- with: calibrated
SELECT CAST(row_number() OVER (ORDER BY loss DESC, day) AS INTEGER) AS rank, day, loss FROM (
  SELECT day, sum(loss) AS loss FROM calibrated WHERE peril = 'storm' GROUP BY day ORDER BY loss DESC, day LIMIT 5)
