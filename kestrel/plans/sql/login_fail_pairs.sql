WITH n AS (SELECT *, lead(state) OVER (PARTITION BY user_id ORDER BY ts, seq) AS ns, lead(seq) OVER (PARTITION BY user_id ORDER BY ts, seq) AS nseq,
                  lead(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS nts, lead(ip) OVER (PARTITION BY user_id ORDER BY ts, seq) AS nip FROM logins)
SELECT user_id, seq AS first_seq, nseq AS second_seq, ts AS first_ts, nts AS second_ts, nip AS ip
FROM n WHERE state = 'fail' AND ns = 'fail' AND nts - ts < 2
