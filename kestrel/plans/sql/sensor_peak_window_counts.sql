WITH w AS (SELECT (ts - (((ts) % 10000) + 10000) % 10000) - i * 10000 AS ws, id, count(*) AS c
           FROM water_levels, range(0, 3) r(i) GROUP BY ALL),
p AS (SELECT id, max(c) AS peak_cnt FROM w GROUP BY id)
SELECT CAST(rk AS INTEGER) AS rk, id, peak_cnt FROM (
  SELECT *, row_number() OVER (ORDER BY peak_cnt DESC, id) AS rk FROM p) WHERE rk <= 3
