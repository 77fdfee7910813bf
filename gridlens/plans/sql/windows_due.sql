-- with: ingest_windows, manifest
SELECT w.source, w.window_start, w.window_end
FROM ingest_windows w LEFT JOIN manifest m ON m.source = w.source AND m.window_start = w.window_start
WHERE m.fetched_at IS NULL
   OR (w.source = 'capacity' AND m.fetched_at < TIMESTAMP '2026-10-29 06:00:00')
   OR (w.source <> 'capacity' AND m.fetched_at < CAST(m.window_end AS TIMESTAMP) + INTERVAL 7 DAY)
