-- with: copies
SELECT v.window_start, coalesce(d.added, 0) AS added, coalesce(d.removed, 0) AS removed, coalesce(d.changed, 0) AS changed
FROM revised v LEFT JOIN (
  SELECT coalesce(a.window_start, b.window_start) AS window_start,
         count(*) FILTER (WHERE a.region_id IS NULL) AS added,
         count(*) FILTER (WHERE b.region_id IS NULL) AS removed,
         count(*) FILTER (WHERE a.region_id IS NOT NULL AND b.region_id IS NOT NULL
                          AND (a.intensity IS DISTINCT FROM b.intensity OR a.intensity_index IS DISTINCT FROM b.intensity_index)) AS changed
  FROM (SELECT c.* FROM copy_intensity c JOIN earliest e ON e.file_id = c.file_id
        WHERE c.window_start IN (SELECT window_start FROM revised)) a
  FULL OUTER JOIN (SELECT c.* FROM copy_intensity c JOIN revised r ON r.file_id = c.file_id) b
    ON b.window_start = a.window_start AND b.period_start_utc = a.period_start_utc AND b.region_id = a.region_id
  GROUP BY 1) d USING (window_start)
