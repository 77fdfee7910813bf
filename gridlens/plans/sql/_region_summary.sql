-- with: periods, regional_mix
region_intensity AS (
  SELECT p.period_label, r.region_id, count(*) AS n_rows, avg(r.intensity::DOUBLE) AS mean_intensity,
         avg(CASE WHEN r.intensity_index IN ('very low', 'low') THEN 1.0 ELSE 0.0 END) AS low_share
  FROM regional_intensity r JOIN periods p ON r.date_key BETWEEN p.start_key AND p.end_key
  GROUP BY p.period_label, r.region_id
),
region_fuel_mix AS (
  SELECT *, CASE WHEN imports <> 100 THEN 100.0 * (wind + solar + hydro + biomass + nuclear) / (100.0 - imports) END AS clean_pct
  FROM (
    SELECT p.period_label, m.region_id,
           avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 1) AS wind, avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 2) AS solar,
           avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 3) AS hydro, avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 4) AS biomass,
           avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 5) AS nuclear, avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 6) AS imports,
           avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 7) AS other, avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 8) AS gas,
           avg(share_pct::DOUBLE) FILTER (WHERE fuel_id = 9) AS coal
    FROM regional_mix m JOIN periods p ON m.date_key BETWEEN p.start_key AND p.end_key
    GROUP BY p.period_label, m.region_id)
),
region_summary AS (
  SELECT i.period_label, i.region_id::TINYINT AS region_id, i.region_id >= 15 AS is_aggregate, i.n_rows,
         CAST(round(CAST(i.mean_intensity AS DECIMAL(38, 9)), 1) AS DOUBLE) AS mean_intensity, CAST(round(CAST(i.low_share AS DECIMAL(38, 9)), 4) AS DOUBLE) AS low_share,
         CAST(round(CAST(wind AS DECIMAL(38, 9)), 1) AS DOUBLE) AS wind, CAST(round(CAST(solar AS DECIMAL(38, 9)), 1) AS DOUBLE) AS solar, CAST(round(CAST(hydro AS DECIMAL(38, 9)), 1) AS DOUBLE) AS hydro, CAST(round(CAST(biomass AS DECIMAL(38, 9)), 1) AS DOUBLE) AS biomass,
         CAST(round(CAST(nuclear AS DECIMAL(38, 9)), 1) AS DOUBLE) AS nuclear, CAST(round(CAST(imports AS DECIMAL(38, 9)), 1) AS DOUBLE) AS imports, CAST(round(CAST(other AS DECIMAL(38, 9)), 1) AS DOUBLE) AS other, CAST(round(CAST(gas AS DECIMAL(38, 9)), 1) AS DOUBLE) AS gas,
         CAST(round(CAST(coal AS DECIMAL(38, 9)), 1) AS DOUBLE) AS coal, CAST(round(CAST(clean_pct AS DECIMAL(38, 9)), 1) AS DOUBLE) AS clean_pct,
         CAST(rank() OVER (PARTITION BY i.period_label, i.region_id >= 15 ORDER BY i.mean_intensity) AS INTEGER) AS greenest_rank
  FROM region_intensity i LEFT JOIN region_fuel_mix f USING (period_label, region_id)
)
