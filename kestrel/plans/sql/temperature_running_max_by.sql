WITH b AS (SELECT seq, id, max(CASE WHEN temperature IS NOT NULL THEN
              struct_pack(v :=  temperature, t := -seq, s := seq, ts := ts, tp := temperature) END) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m
           FROM temperatures)
SELECT seq, id, m.s AS max_seq, m.ts AS ts, m.tp AS temperature FROM b
