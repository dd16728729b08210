WITH k AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM water_levels)
SELECT id, seq, '-' AS op, CAST(k - 1 AS BIGINT) AS cnt FROM k WHERE k > 1
UNION ALL
SELECT id, seq, '+' AS op, CAST(k AS BIGINT) AS cnt FROM k
