ingest_windows AS (
  SELECT 'national' AS source, CAST(d AS DATE) AS window_start, CAST(d + INTERVAL 14 DAY AS DATE) AS window_end
  FROM generate_series(TIMESTAMP '2018-05-11', TIMESTAMP '2026-11-05', INTERVAL 14 DAY) t(d)
  UNION ALL SELECT 'generation_mix', CAST(d AS DATE), CAST(d + INTERVAL 14 DAY AS DATE)
  FROM generate_series(TIMESTAMP '2018-05-11', TIMESTAMP '2026-11-05', INTERVAL 14 DAY) t(d)
  UNION ALL SELECT 'regional', CAST(d AS DATE), CAST(d + INTERVAL 7 DAY AS DATE)
  FROM generate_series(TIMESTAMP '2018-05-11', TIMESTAMP '2026-11-05', INTERVAL 7 DAY) t(d)
  UNION ALL SELECT 'weather', CAST(d AS DATE), CAST(d + INTERVAL 1 MONTH AS DATE)
  FROM generate_series(TIMESTAMP '2018-05-01', TIMESTAMP '2026-11-05', INTERVAL 1 MONTH) t(d)
  UNION ALL SELECT 'price', CAST(d AS DATE), CAST(d + INTERVAL 1 MONTH AS DATE)
  FROM generate_series(TIMESTAMP '2018-05-01', TIMESTAMP '2026-11-05', INTERVAL 1 MONTH) t(d)
  UNION ALL SELECT 'generation', CAST(d AS DATE), CAST(d + INTERVAL 1 MONTH AS DATE)
  FROM generate_series(TIMESTAMP '2009-01-01', TIMESTAMP '2026-11-05', INTERVAL 1 MONTH) t(d)
  UNION ALL SELECT 'capacity', DATE '2019-01-01', DATE '2026-11-05'
)
