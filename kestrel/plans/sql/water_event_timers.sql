SELECT DISTINCT id, hm - 2001 + 5000 AS fire_ts FROM (SELECT id, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm FROM water_levels)
WHERE hm IS NOT NULL
