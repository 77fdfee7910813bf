-- with: regional_intensity
SELECT period_start_utc, region_id, intensity, intensity_index FROM regional_intensity
