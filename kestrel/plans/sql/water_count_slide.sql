WITH k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k,
                  CAST(sum(CAST(vc AS DOUBLE)) OVER (PARTITION BY id ORDER BY seq
                       ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) AS s
           FROM water_levels)
SELECT id, seq, CAST(least(k, 5) AS INTEGER) AS rows, s AS sum_vc FROM k WHERE k % 2 = 0
