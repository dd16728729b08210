WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm
  FROM user_behavior),
x AS (SELECT item_id, seq, hm, (ts - (((ts) % 10) + 10) % 10) - i * 10 AS ws FROM m, range(0, 3) r(i)
      WHERE behavior = 'pv'),
c AS (SELECT *, CASE WHEN hm IS NULL OR hm - 2 < ws + 30 THEN 'on'
                     WHEN hm - 2 < ws + 32 THEN 'late' ELSE 'drop' END AS st FROM x),
late AS (SELECT ws, item_id, seq, row_number() OVER (PARTITION BY ws ORDER BY seq) AS rev
         FROM c WHERE st = 'late'),
revs AS (SELECT DISTINCT ws, rev FROM late
         UNION ALL SELECT DISTINCT ws, 0 FROM c WHERE st = 'on'),
t AS (SELECT ws, item_id, 0 AS rev FROM c WHERE st = 'on'
      UNION ALL SELECT ws, item_id, rev FROM late),
cnts AS (SELECT r.ws, r.rev, t.item_id, count(*) AS cnt
         FROM revs r JOIN t ON t.ws = r.ws AND t.rev <= r.rev GROUP BY ALL)
SELECT ws AS window_start, ws + 30 AS window_end, CAST(rev AS INTEGER) AS revision,
       CAST(rk AS INTEGER) AS rk, item_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY ws, rev ORDER BY cnt DESC, item_id) AS rk
      FROM cnts) WHERE rk <= 3
