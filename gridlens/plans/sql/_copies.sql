-- with: latest
copy_intensity AS (
  SELECT file_id, window_start, ts AS period_start_utc, region_id::TINYINT AS region_id,
         max(forecast)::SMALLINT AS intensity, max(idx) AS intensity_index
  FROM (SELECT f.file_id, f.window_start, f.window_end, try_cast(left(r.period_from, 16) AS TIMESTAMP) AS ts,
               r.regionid AS region_id, r.intensity.forecast AS forecast, r.intensity."index" AS idx
        FROM regional_feed r JOIN feed_files f ON f.file_id = r.file_id AND f.source = 'regional')
  WHERE ts >= window_start AND ts < window_end AND forecast BETWEEN 0 AND 1000
  GROUP BY file_id, window_start, ts, region_id
),
earliest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY source, window_start ORDER BY modified_at, file_id) AS rn
    FROM feed_files f WHERE source = 'regional') WHERE rn = 1
),
revised AS (SELECT * FROM latest WHERE source = 'regional' AND copies > 1)
