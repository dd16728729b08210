WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm FROM user_behavior)
SELECT seq, item_id, ts FROM m
WHERE behavior = 'pv' AND hm IS NOT NULL AND hm - 2 >= (ts - ((ts % 10) + 10) % 10) + 30 + 2
