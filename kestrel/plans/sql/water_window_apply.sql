SELECT id, (ts - (((ts) % 5000) + 5000) % 5000) AS window_start, (ts - (((ts) % 5000) + 5000) % 5000) + 5000 AS window_end,
       count(*) AS cnt, list(vc ORDER BY seq) AS vcs
FROM water_levels GROUP BY ALL
