WITH k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM water_levels)
SELECT id, CAST((k - 1) // 5 AS BIGINT) AS block, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM k GROUP BY id, (k - 1) // 5 HAVING count(*) = 5
