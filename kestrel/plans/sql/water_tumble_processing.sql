SELECT id, (proc_ms - (((proc_ms) % 5000) + 5000) % 5000) AS window_start, (proc_ms - (((proc_ms) % 5000) + 5000) % 5000) + 5000 AS window_end,
       count(*) AS cnt, sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM water_levels GROUP BY ALL
