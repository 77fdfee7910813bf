-- with: latest
SELECT source, window_start, window_end, file_id, file_path, modified_at, copies FROM latest
