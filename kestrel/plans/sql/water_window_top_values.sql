WITH k AS (SELECT id, ts, vc, seq, row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS k
           FROM water_levels WHERE vc IS NOT NULL),
w AS (SELECT (ts - (((ts) % 10000) + 10000) % 10000) - i * 10000 AS ws, vc, arg_max(id, seq) AS id, arg_max(k, seq) AS cnt
      FROM k, range(0, 3) r(i) GROUP BY ALL)
SELECT ws AS window_start, ws + 30000 AS window_end, CAST(rk AS INTEGER) AS rk, vc, id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY vc DESC) AS rk FROM w) WHERE rk <= 3
