SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ts, max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temperature FROM temperatures
