WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm FROM water_levels),
x AS (SELECT id, vc, seq, hm, (ts - (((ts) % 5000) + 5000) % 5000) - i * 5000 AS ws FROM m, range(0, 6) r(i)),
c AS (SELECT *, CASE WHEN hm IS NULL OR hm - 2000 < ws + 30000 THEN 'on'
                     WHEN hm - 2000 < ws + 32000 THEN 'late' ELSE 'drop' END AS st FROM x),
late AS (SELECT id, ws, vc, seq, row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS rev
         FROM c WHERE st = 'late'),
revs AS (SELECT DISTINCT id, ws, rev FROM late
         UNION ALL SELECT DISTINCT id, ws, 0 FROM c WHERE st = 'on'),
t AS (SELECT id, ws, vc, 0 AS rev FROM c WHERE st = 'on' UNION ALL SELECT id, ws, vc, rev FROM late)
SELECT r.id, r.ws AS window_start, r.ws + 30000 AS window_end, CAST(r.rev AS INTEGER) AS revision,
       count(*) AS cnt, sum(CAST(t.vc AS DOUBLE)) AS sum_vc
FROM revs r JOIN t ON t.id = r.id AND t.ws = r.ws AND t.rev <= r.rev
GROUP BY r.id, r.ws, r.rev
