-- with: latest
national_rows AS (
  SELECT * FROM (
    SELECT l.source, l.window_start, l.window_end, n.file_id,
           try_cast(left(n.period_from, 16) AS TIMESTAMP) AS ts, n.intensity, n.generationmix
    FROM national_feed n JOIN latest l ON l.file_id = n.file_id AND l.source IN ('national', 'generation_mix')) e
  WHERE ts >= window_start AND ts < window_end
)
