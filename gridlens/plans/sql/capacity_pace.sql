-- with: progress
SELECT technology,
       CASE WHEN latest_year <> first_year THEN (latest_gw - first_gw) / (latest_year - first_year) END AS past_pace,
       CASE WHEN latest_year <> 2030 THEN (target_gw - latest_gw) / (2030 - latest_year) END AS needed_pace
FROM (SELECT technology, arg_min(gw, year) FILTER (WHERE basis = 'actual') AS first_gw,
             arg_max(gw, year) FILTER (WHERE basis = 'actual') AS latest_gw,
             min(year) FILTER (WHERE basis = 'actual') AS first_year, max(year) FILTER (WHERE basis = 'actual') AS latest_year,
             max(gw) FILTER (WHERE basis = 'target') AS target_gw
      FROM cap_gw GROUP BY technology)
WHERE latest_year IS NOT NULL AND target_gw IS NOT NULL
