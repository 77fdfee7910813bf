-- with: national_rows
national_intensity AS (
  SELECT ts AS period_start_utc,
         (ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London' AS period_start_uk,
         CAST(strftime((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London', '%Y%m%d') AS INTEGER) AS date_key,
         CAST(hour((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') * 2
              + minute((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') // 30 AS TINYINT) AS half_hour,
         forecast, actual, intensity_index
  FROM (
    SELECT ts, forecast, actual, intensity_index,
           row_number() OVER (PARTITION BY ts ORDER BY forecast ASC NULLS FIRST, actual ASC NULLS FIRST,
                                                     intensity_index ASC NULLS FIRST) AS rn
    FROM (SELECT ts,
                 CASE WHEN intensity.forecast BETWEEN 0 AND 1000 THEN intensity.forecast END::SMALLINT AS forecast,
                 CASE WHEN intensity.actual BETWEEN 0 AND 1000 THEN intensity.actual END::SMALLINT AS actual,
                 intensity."index" AS intensity_index
          FROM national_rows WHERE source = 'national'))
  WHERE rn = 1
)
