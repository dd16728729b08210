SELECT id, (ts - (((ts) % 5000) + 5000) % 5000) AS window_start, (ts - (((ts) % 5000) + 5000) % 5000) + 5000 AS window_end, seq, ts, vc
FROM water_levels WHERE vc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, (ts - (((ts) % 5000) + 5000) % 5000) ORDER BY vc, seq) = 1
