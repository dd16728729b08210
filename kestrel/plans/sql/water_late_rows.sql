WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm FROM water_levels)
SELECT seq, id, ts, vc FROM m
WHERE hm IS NOT NULL AND hm - 2000 >= (ts - (((ts) % 5000) + 5000) % 5000) + 30000 + 2000
