SELECT 'temperature' AS kind, id, ts * 1000 AS ts_ms, temperature AS value, seq FROM temperatures
UNION ALL SELECT 'water' AS kind, id, ts AS ts_ms, vc AS value, seq FROM water_levels
