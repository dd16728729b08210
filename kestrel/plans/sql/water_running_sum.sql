SELECT seq, id,
       CAST(sum(CAST(vc AS DOUBLE)) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS total
FROM water_levels
