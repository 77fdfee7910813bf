-- with: manifest
SELECT source, count(*) AS windows, count(*) FILTER (WHERE loaded_at IS NULL) AS not_loaded, min(window_start) AS first_start,
       max(window_end) AS last_end, sum(compressed_bytes) / 1048576.0 AS mib
FROM manifest GROUP BY source
