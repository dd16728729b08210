WITH o AS (SELECT *, lag(proc_ms) OVER (PARTITION BY id ORDER BY proc_ms, seq) AS p FROM water_levels),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR proc_ms - p > 5000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY proc_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, min(proc_ms) AS window_start, max(proc_ms) + 5000 AS window_end, count(*) AS cnt,
       sum(CAST(vc AS DOUBLE)) AS sum_vc
FROM s GROUP BY id, sid
