WITH n AS (SELECT seq, id, temperature,
                  lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature
           FROM temperatures WHERE temperature IS NOT NULL)
SELECT seq, id, prev_temperature, temperature FROM n
WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) >= 10
