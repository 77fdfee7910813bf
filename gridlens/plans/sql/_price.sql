-- with: latest
price_rates AS (
  SELECT * FROM (
    SELECT l.window_start, l.window_end, p.product, try_cast(p.part_from AS DATE) AS part_from,
           try_cast(p.part_to AS DATE) AS part_to, e.key AS letter, r.pos, r.rate
    FROM price_feed p JOIN latest l ON l.file_id = p.file_id AND l.source = 'price',
         LATERAL (SELECT unnest(map_entries(p.regions)) AS e) AS me(e),
         LATERAL (SELECT unnest(generate_series(1, len(e.value))) AS pos, unnest(e.value) AS rate) AS r)
),
price AS (
  SELECT ts AS period_start_utc, region_id::TINYINT AS region_id,
         CAST(strftime((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London', '%Y%m%d') AS INTEGER) AS date_key,
         CAST(hour((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') * 2
              + minute((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/London') // 30 AS TINYINT) AS half_hour,
         CAST(round(CAST(p AS DECIMAL(38, 9)), 3) AS DECIMAL(7, 3)) AS price_p_kwh, product AS product_code
  FROM (
    SELECT ts, region_id, p, product,
           row_number() OVER (PARTITION BY ts, region_id ORDER BY part_from, pos, product) AS rn
    FROM (
      SELECT try_cast(left(rate.valid_from, 16) AS TIMESTAMP) AS ts, rate.p AS p, product, part_from, part_to, pos,
             window_start, window_end,
             CASE letter WHEN 'P' THEN 1 WHEN 'N' THEN 2 WHEN 'G' THEN 3 WHEN 'F' THEN 4 WHEN 'M' THEN 5
                         WHEN 'D' THEN 6 WHEN 'K' THEN 7 WHEN 'E' THEN 8 WHEN 'B' THEN 9 WHEN 'A' THEN 10
                         WHEN 'L' THEN 11 WHEN 'H' THEN 12 WHEN 'C' THEN 13 WHEN 'J' THEN 14 END AS region_id
      FROM price_rates) x
    WHERE ts >= part_from AND ts < part_to AND ts >= window_start AND ts < window_end)
  WHERE rn = 1
)
