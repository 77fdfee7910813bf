-- with: latest
regional_entries AS (
  SELECT * FROM (
    SELECT l.window_start, l.window_end,
           try_cast(left(r.period_from, 16) AS TIMESTAMP) AS ts,
           r.regionid AS region_id, r.intensity.forecast AS forecast, r.intensity."index" AS idx,
           r.generationmix
    FROM regional_feed r JOIN latest l ON l.file_id = r.file_id AND l.source = 'regional') e
  WHERE ts >= window_start AND ts < window_end AND forecast BETWEEN 0 AND 1000
)
