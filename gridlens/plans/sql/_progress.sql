-- with: capacity
cap_gw AS (SELECT technology, year, basis, CAST(round(CAST(capacity_mw / 1000.0 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS gw FROM capacity),
progress AS (
  SELECT technology, built_gw, outlook_gw, target_gw, target_gw - outlook_gw AS shortfall_gw,
         outlook_gw / target_gw AS ratio,
         CASE WHEN outlook_gw / target_gw >= 1 THEN 'on pace' WHEN outlook_gw / target_gw >= 0.8 THEN 'a little behind'
              ELSE 'well behind' END AS verdict
  FROM (SELECT technology,
               arg_max(gw, year) FILTER (WHERE basis = 'actual') AS built_gw,
               max(gw) FILTER (WHERE basis = 'outlook') AS outlook_gw,
               max(gw) FILTER (WHERE basis = 'target') AS target_gw,
               count(DISTINCT basis) AS bases
        FROM cap_gw GROUP BY technology) WHERE bases = 3
)
