-- with: progress
SELECT (SELECT technology FROM progress ORDER BY shortfall_gw DESC, technology LIMIT 1) AS largest_gap_technology,
       (SELECT max(shortfall_gw) FROM progress) AS largest_gap_gw,
       (SELECT technology FROM progress ORDER BY ratio, technology LIMIT 1) AS lowest_ratio_technology,
       (SELECT max(shortfall_gw) FROM progress) >
         (SELECT sum(greatest(shortfall_gw, 0)) - greatest(max(shortfall_gw), 0) FROM progress) AS gap_exceeds_rest
