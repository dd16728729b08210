WITH w AS (
  SELECT item_id, (ts - (((ts) % 10) + 10) % 10) - i * 10 AS window_start
  FROM user_behavior, range(0, 3) r(i) WHERE behavior = 'pv'),
c AS (SELECT window_start, window_start + 30 AS window_end, item_id, count(*) AS cnt
      FROM w GROUP BY ALL)
SELECT window_start, window_end, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, item_id) AS INTEGER) AS rk
FROM c QUALIFY rk <= 3
