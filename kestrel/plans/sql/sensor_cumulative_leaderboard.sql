WITH k AS (SELECT id, ts, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM water_levels),
w AS (SELECT (ts - (((ts) % 10000) + 10000) % 10000) - i * 10000 AS ws, id, max(k) AS cnt
      FROM k, range(0, 3) r(i) GROUP BY ALL)
SELECT ws AS window_start, ws + 30000 AS window_end, CAST(rk AS INTEGER) AS rk, id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, id) AS rk FROM w) WHERE rk <= 3
