-- with: manifest
SELECT source, window_start, window_end, compressed_bytes, fetched_at, loaded_at FROM manifest
