SELECT r.file_id, f.source, f.window_start, f.window_end, f.modified_at, r.period_from, r.regionid,
       r.intensity.forecast AS forecast, r.intensity."index" AS intensity_index
FROM regional_feed r JOIN feed_files f ON f.file_id = r.file_id
