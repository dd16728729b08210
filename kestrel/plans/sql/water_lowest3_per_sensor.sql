SELECT id, CAST(rk AS INTEGER) AS rk, seq, ts, vc FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY vc, seq) AS rk
  FROM water_levels WHERE vc IS NOT NULL) WHERE rk <= 3
