-- with: regional_mix
SELECT region_id, period_start_utc, 100.0 * clean / greatest(100.0 - imports, 1.0) AS clean_pct FROM (
  SELECT region_id, period_start_utc,
         coalesce(sum(share_pct) FILTER (WHERE fuel_id IN (1, 2, 3, 4, 5)), 0)::DOUBLE AS clean,
         coalesce(sum(share_pct) FILTER (WHERE fuel_id = 6), 0)::DOUBLE AS imports,
         max(period_start_utc) OVER (PARTITION BY region_id) AS newest
  FROM regional_mix GROUP BY region_id, period_start_utc) WHERE period_start_utc = newest
