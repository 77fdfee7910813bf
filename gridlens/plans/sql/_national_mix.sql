-- with: national_rows, fuels
national_mix AS (
  SELECT ts AS period_start_utc, fuel_id::TINYINT AS fuel_id,
         CAST(strftime((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London', '%Y%m%d') AS INTEGER) AS date_key,
         CAST(hour((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') * 2
              + minute((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') // 30 AS TINYINT) AS half_hour,
         CAST(round(CAST(max(perc) AS DECIMAL(38, 9)), 1) AS DECIMAL(4, 1)) AS share_pct
  FROM (SELECT ts, m.fuel AS fuel, m.perc AS perc
        FROM (SELECT ts, unnest(generationmix) AS m FROM national_rows WHERE source = 'generation_mix')) x
  JOIN fuels ON fuels.fuel_key = x.fuel
  WHERE perc IS NOT NULL
  GROUP BY ts, fuel_id
)
