SELECT id, ts, vc, seq, proc_ms FROM water_levels
QUALIFY row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) = 1
