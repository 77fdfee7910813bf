-- with: regional_entries
regional_intensity AS (
  SELECT ts AS period_start_utc, region_id::TINYINT AS region_id,
         CAST(strftime((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London', '%Y%m%d') AS INTEGER) AS date_key,
         CAST(hour((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') * 2
              + minute((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') // 30 AS TINYINT) AS half_hour,
         max(forecast)::SMALLINT AS intensity, max(idx) AS intensity_index
  FROM regional_entries GROUP BY ts, region_id
)
