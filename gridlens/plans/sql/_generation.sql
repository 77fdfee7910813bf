-- with: latest
gen_rows AS (
  SELECT * FROM (
    SELECT l.window_start, l.window_end, try_cast(g.datetime AS TIMESTAMP) AS ts, g.*
    FROM generation_feed g JOIN latest l ON l.file_id = g.file_id AND l.source = 'generation') e
  WHERE ts >= window_start AND ts < window_end
),
generation AS (
  SELECT ts AS period_start_utc, fuel_id::TINYINT AS fuel_id,
         CAST(strftime((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London', '%Y%m%d') AS INTEGER) AS date_key,
         CAST(hour((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') * 2
              + minute((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') // 30 AS TINYINT) AS half_hour,
         mw
  FROM (
    SELECT ts, 1 AS fuel_id, CAST(try_cast(g.wind AS DECIMAL(8,1)) + coalesce(try_cast(g.wind_emb AS DECIMAL(8,1)), 0) AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 2 AS fuel_id, try_cast(g.solar AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 3 AS fuel_id, try_cast(g.hydro AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 4 AS fuel_id, try_cast(g.biomass AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 5 AS fuel_id, try_cast(g.nuclear AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 6 AS fuel_id, try_cast(g.imports AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 7 AS fuel_id, try_cast(g.other AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 8 AS fuel_id, try_cast(g.gas AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 9 AS fuel_id, try_cast(g.coal AS DECIMAL(8,1)) AS mw FROM gen_rows g
    UNION ALL
    SELECT ts, 10 AS fuel_id, try_cast(g.storage AS DECIMAL(8,1)) AS mw FROM gen_rows g
  ) u WHERE mw IS NOT NULL
)
