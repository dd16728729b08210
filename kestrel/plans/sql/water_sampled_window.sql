WITH w AS (SELECT id, vc, ts AS t, (ts - (((ts) % 120000) + 120000) % 120000) - i * 120000 AS window_start
           FROM water_levels, range(0, 1) r(i))
SELECT id, window_start, window_start + 5000 AS window_end, count(*) AS cnt, sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM w WHERE window_start + 5000 > t GROUP BY ALL
