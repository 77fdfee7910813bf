-- with: weather
SELECT hour_start_utc, point_id, wind_speed_100m, solar_radiation, temperature_c FROM weather
