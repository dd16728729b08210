SELECT id, (ts - (((ts) % 5000) + 5000) % 5000) AS window_start, (ts - (((ts) % 5000) + 5000) % 5000) + 5000 AS window_end,
       sum(CAST(vc AS DOUBLE)) / count(vc) AS avg_vc, max(vc) AS max_vc, count(*) AS cnt
FROM water_levels GROUP BY ALL
