SELECT ts AS period_start_utc, (ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London' AS period_start_uk,
       CAST(strftime((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London', '%Y%m%d') AS INTEGER) AS date_key,
       CAST(hour((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') * 2
            + minute((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') // 30 AS TINYINT) AS half_hour
FROM (SELECT DISTINCT try_cast(left(period_from, 16) AS TIMESTAMP) AS ts FROM national_feed) WHERE ts IS NOT NULL
