SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt FROM temperatures
