-- with: storms, floods
scales AS (
  SELECT storm_scale, (863000000.0 - storm_scale * (SELECT coalesce(sum(loss), 0) FROM storms WHERE year(day) = 2023))
                      / (SELECT sum(loss) FROM floods WHERE year(day) = 2023) AS flood_scale
  FROM (SELECT (SELECT sum(abi_wind) FROM loss_events WHERE fits = 'storm')
               / (SELECT sum(s.loss) FROM loss_events e JOIN storms s ON s.day BETWEEN e.start_day AND e.end_day
                  WHERE e.fits = 'storm') AS storm_scale)
),
calibrated AS (
  SELECT 'storm' AS peril, region_id, day, loss * storm_scale AS loss, storm_scale, flood_scale FROM storms, scales
  UNION ALL
  SELECT 'flood', region_id, day, loss * flood_scale, storm_scale, flood_scale FROM floods, scales
),
annual AS (
  SELECT sp.peril, sp.year::INTEGER AS year, sp.region_id::INTEGER AS region_id, coalesce(s.loss, 0.0) AS loss
  FROM (SELECT 'storm' AS peril, y AS year, region_id FROM insured_portfolio, generate_series(1979, 2025) t(y)
        UNION ALL SELECT 'flood', y, region_id FROM insured_portfolio, generate_series(2006, 2025) t(y)) sp
  LEFT JOIN (SELECT peril, year(day) AS year, region_id, sum(loss) AS loss FROM calibrated GROUP BY ALL) s
         USING (peril, year, region_id)
),
daily AS (
  SELECT peril, region_id, day, sum(loss) AS loss FROM calibrated
  WHERE (peril = 'storm' AND year(day) BETWEEN 1979 AND 2025) OR (peril = 'flood' AND year(day) BETWEEN 2006 AND 2025)
  GROUP BY ALL
  UNION ALL
  SELECT peril, 0, day, sum(loss) FROM calibrated
  WHERE (peril = 'storm' AND year(day) BETWEEN 1979 AND 2025) OR (peril = 'flood' AND year(day) BETWEEN 2006 AND 2025)
  GROUP BY ALL
),
freq AS (
  SELECT g.peril, g.region_id::INTEGER AS region_id, coalesce(d.n, 0)::BIGINT AS loss_days,
         coalesce(d.n, 0) / CASE g.peril WHEN 'storm' THEN 47.0 ELSE 20.0 END AS days_per_year,
         coalesce(d.m, 0.0) AS mean_loss
  FROM (SELECT p.peril, r.region_id FROM (SELECT region_id FROM insured_portfolio UNION ALL SELECT 0) r,
        (VALUES ('storm'), ('flood')) p(peril)) g
  LEFT JOIN (SELECT peril, region_id, count(*) AS n, avg(loss) AS m FROM daily GROUP BY ALL) d USING (peril, region_id)
)
