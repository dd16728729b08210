SELECT id, sum(CAST(temperature AS DOUBLE)) / count(temperature) AS avg_temperature
FROM temperatures GROUP BY id
