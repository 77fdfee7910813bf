capacity_scenarios AS (
  SELECT try_cast(edition AS SMALLINT) AS edition,
         coalesce(nullif(record['Scenario'], ''), nullif(record['Pathway'], '')) AS scenario,
         CASE lower(trim(record['Type']))
           WHEN 'offshore wind' THEN 'Offshore wind' WHEN 'onshore wind' THEN 'Onshore wind'
           WHEN 'solar' THEN 'Solar' WHEN 'solar pv' THEN 'Solar'
           WHEN 'battery' THEN 'Batteries' WHEN 'batteries' THEN 'Batteries' END AS technology,
         CAST(e.key AS SMALLINT) AS year,
         try_cast(replace(e.value, ',', '') AS DOUBLE) AS mw
  FROM capacity_records c, LATERAL (SELECT unnest(map_entries(c.record)) AS e) AS me(e)
  WHERE dataset = 'fes' AND record['Variable'] = 'Capacity (MW)'
    AND regexp_full_match(e.key, '[12][0-9]{3}')
    AND scenario IS NOT NULL AND technology IS NOT NULL AND mw IS NOT NULL
),
capacity_actuals AS (
  SELECT technology, year, 'actual' AS basis, 'NESO FES ' || CAST(max(edition) AS VARCHAR) AS source_name,
         max(mw) AS capacity_mw FROM (
    SELECT edition, scenario, technology, year, sum(mw) AS mw
    FROM capacity_scenarios WHERE year = edition - 1
    GROUP BY edition, scenario, technology, year HAVING sum(mw) > 0)
  GROUP BY technology, year
),
capacity_outlook AS (
  SELECT technology, CAST(2030 AS SMALLINT) AS year, 'outlook' AS basis, min(scenario) AS source_name, sum(mw) AS capacity_mw
  FROM capacity_scenarios
  WHERE edition = (SELECT max(edition) FROM capacity_scenarios) AND starts_with(scenario, 'Ten Year') AND year = 2030
  GROUP BY technology
),
capacity_targets AS (
  SELECT technology, CAST(2030 AS SMALLINT) AS year, 'target' AS basis, 'adequacy 2030/31' AS source_name,
         sum(mw) AS capacity_mw FROM (
    SELECT record['Technology'] AS technology,
           try_cast(CASE WHEN map_contains(record, 'Installed_Capacity_in_MW') THEN record['Installed_Capacity_in_MW']
                         ELSE record['Installed Capacity (MW)'] END AS DOUBLE) AS mw
    FROM capacity_records
    WHERE dataset = 'adequacy' AND record['Future Year'] = '2030/31'
      AND record['Technology'] IN ('Offshore wind', 'Onshore wind', 'Solar', 'Batteries'))
  WHERE mw IS NOT NULL GROUP BY technology
),
capacity AS (
  SELECT technology, year, basis, source_name,
         CAST(round(CAST(capacity_mw AS DECIMAL(38, 9)), 0) AS DECIMAL(9, 0)) AS capacity_mw
  FROM (SELECT technology, year, basis, source_name, capacity_mw FROM capacity_actuals
        UNION ALL SELECT technology, year, basis, source_name, capacity_mw FROM capacity_outlook
        UNION ALL SELECT technology, year, basis, source_name, capacity_mw FROM capacity_targets)
)
