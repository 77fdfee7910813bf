latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*,
           row_number() OVER (PARTITION BY source, window_start
                              ORDER BY modified_at DESC, settled DESC, file_id ASC) AS rn,
           count(*) OVER (PARTITION BY source, window_start) AS copies
    FROM feed_files f) WHERE rn = 1
)
