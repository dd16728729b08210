SELECT seq, id, CAST(sum(CAST(temperature AS DOUBLE)) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DOUBLE) / count(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
       AS avg_temperature
FROM temperatures
