SELECT (ts - (((ts) % 3600) + 3600) % 3600) AS window_start, (ts - (((ts) % 3600) + 3600) % 3600) + 3600 AS window_end, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
