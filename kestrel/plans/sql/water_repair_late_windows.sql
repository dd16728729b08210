SELECT id, (ts - (((ts) % 5000) + 5000) % 5000) - i * 5000 AS window_start, (ts - (((ts) % 5000) + 5000) % 5000) - i * 5000 + 30000 AS window_end,
       count(*) AS cnt, sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM water_levels, range(0, 6) r(i) GROUP BY ALL
