SELECT id, (ts - (((ts) % 60000) + 60000) % 60000) AS window_start, (ts - (((ts) % 60000) + 60000) % 60000) + 60000 AS window_end,
       count(*) AS cnt, sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM water_levels GROUP BY ALL
