prefix_mode AS (
  SELECT prefix, region_id FROM (
    SELECT prefix, region_id, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, region_id) AS rn FROM (
      SELECT left(code, 3) AS prefix, region_id, count(*) AS n FROM flood_areas WHERE region_id IS NOT NULL GROUP BY ALL))
  WHERE rn = 1
),
resolved AS (
  SELECT w.issued, w.code, coalesce(a.region_id, pm.region_id)::INTEGER AS region_id
  FROM flood_warnings w LEFT JOIN flood_areas a ON a.code = w.code LEFT JOIN prefix_mode pm ON pm.prefix = left(w.code, 3)
  WHERE lower(w.type) IN ('flood warning', 'severe flood warning') AND w.code IS NOT NULL
    AND coalesce(a.region_id, pm.region_id) IS NOT NULL
),
floods AS (SELECT region_id, CAST(issued AS DATE) AS day, count(*)::DOUBLE AS loss FROM resolved GROUP BY ALL)
