SELECT seq, id, ts, vc,
       CAST(sum(CAST(vc AS DOUBLE)) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 5000 PRECEDING AND CURRENT ROW) AS DOUBLE) AS total
FROM water_levels
