WITH m AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm FROM water_levels)
SELECT seq, id, ts, wm AS watermark, coalesce(ts <= wm, false) AS behind,
       CAST(CASE WHEN ts <= wm THEN wm - ts ELSE 0 END AS BIGINT) AS lag_ms
FROM m
