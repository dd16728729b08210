SELECT id, vc, seq, ts, proc_ms FROM water_levels
QUALIFY row_number() OVER (PARTITION BY id, vc ORDER BY seq) = 1
