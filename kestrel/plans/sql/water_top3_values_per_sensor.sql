SELECT id, CAST(rk AS INTEGER) AS rk, vc, cnt FROM (
  SELECT id, vc, count(*) AS cnt, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rk
  FROM water_levels WHERE vc IS NOT NULL GROUP BY id, vc) WHERE rk <= 3
