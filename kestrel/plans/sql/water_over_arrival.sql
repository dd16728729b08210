SELECT seq, id,
       max(ts) OVER (PARTITION BY id ORDER BY proc_ms, seq ROWS UNBOUNDED PRECEDING) AS max_ts,
       CAST(sum(CAST(vc AS DOUBLE)) OVER (PARTITION BY id ORDER BY proc_ms, seq
            ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS sum_vc
FROM water_levels
