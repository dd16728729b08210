SELECT id, ts - ((ts % 5000) + 5000) % 5000 AS window_start, ts - ((ts % 5000) + 5000) % 5000 + 5000 AS window_end,
       count(*) AS cnt, sum(vc) AS sum_vc
FROM water_levels GROUP BY ALL
