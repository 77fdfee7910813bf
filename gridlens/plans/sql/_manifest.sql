manifest AS (
  SELECT source, window_start, window_end, compressed_bytes, fetched_at, loaded_at, file_id FROM (
    SELECT f.*, row_number() OVER (PARTITION BY source, window_start ORDER BY fetched_at DESC, file_id DESC) AS rn
    FROM feed_files f) WHERE rn = 1
)
