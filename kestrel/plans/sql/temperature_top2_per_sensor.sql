SELECT id, CAST(rk AS INTEGER) AS rk, temperature FROM (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rk
  FROM temperatures WHERE temperature IS NOT NULL) WHERE rk <= 2
