-- with: regional_intensity
ri_last AS (SELECT max(date_key) AS last_key, strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d')::DATE AS last_day
            FROM regional_intensity),
periods AS (
  SELECT CAST(y AS VARCHAR) AS period_label, greatest(y * 10000 + 101, 20180511)::INTEGER AS start_key,
         least(y * 10000 + 1231, last_key)::INTEGER AS end_key
  FROM ri_last, LATERAL (SELECT unnest(generate_series(2018, year(last_day))) AS y) g
  WHERE last_key IS NOT NULL
  UNION ALL
  SELECT 'L12M', CAST(strftime(last_day - INTERVAL 12 MONTH + INTERVAL 1 DAY, '%Y%m%d') AS INTEGER), last_key::INTEGER
  FROM ri_last WHERE last_key IS NOT NULL
)
