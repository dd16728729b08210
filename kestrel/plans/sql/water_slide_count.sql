WITH w AS (SELECT id, vc, ts AS t, (ts - (((ts) % 2000) + 2000) % 2000) - i * 2000 AS window_start
           FROM water_levels, range(0, 3) r(i))
SELECT id, window_start, window_start + 6000 AS window_end, count(*) AS cnt, sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM w WHERE window_start + 6000 > t GROUP BY ALL
