-- with: region_summary
SELECT region_id, clean_pct, CAST(pos AS INTEGER) AS position, pos <= 3 AS top, pos > n - 3 AS bottom FROM (
  SELECT region_id, clean_pct, row_number() OVER (ORDER BY clean_pct DESC, region_id) AS pos, count(*) OVER () AS n
  FROM region_summary WHERE period_label = 'L12M' AND region_id BETWEEN 1 AND 14 AND clean_pct IS NOT NULL)
