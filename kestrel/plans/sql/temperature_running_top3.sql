WITH a AS (SELECT id, seq FROM temperatures),
h AS (SELECT a.seq, a.id, b.seq AS top_seq, b.temperature,
             row_number() OVER (PARTITION BY a.seq ORDER BY b.temperature DESC, b.seq) AS rk
      FROM a JOIN temperatures b ON b.id = a.id AND b.seq <= a.seq AND b.temperature IS NOT NULL)
SELECT seq, id, CAST(rk AS INTEGER) AS rk, top_seq, temperature FROM h WHERE rk <= 3
