WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS p FROM water_levels),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR ts - p > 5000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, min(ts) AS window_start, max(ts) + 5000 AS window_end, count(*) AS cnt,
       sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM s GROUP BY id, sid
