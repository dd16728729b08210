WITH n AS (SELECT *, lead(state, 1) OVER (PARTITION BY user_id ORDER BY ts, seq) AS s1, lead(state, 2) OVER (PARTITION BY user_id ORDER BY ts, seq) AS s2,
                  lead(seq, 1) OVER (PARTITION BY user_id ORDER BY ts, seq) AS q1, lead(seq, 2) OVER (PARTITION BY user_id ORDER BY ts, seq) AS q2,
                  lead(ts, 2) OVER (PARTITION BY user_id ORDER BY ts, seq) AS t2, lead(ip, 2) OVER (PARTITION BY user_id ORDER BY ts, seq) AS ip2 FROM logins)
SELECT user_id, seq AS first_seq, q1 AS second_seq, q2 AS third_seq, ts AS first_ts, t2 AS third_ts, ip2 AS ip
FROM n WHERE state = 'fail' AND s1 = 'fail' AND s2 = 'success' AND t2 - ts < 2
