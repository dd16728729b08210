WITH n AS (SELECT *, lead(state) OVER (ORDER BY ts, seq) AS ns, lead(seq) OVER (ORDER BY ts, seq) AS nseq,
                  lead(ts) OVER (ORDER BY ts, seq) AS nts, lead(user_id) OVER (ORDER BY ts, seq) AS nu
           FROM logins)
SELECT seq AS first_seq, nseq AS second_seq, user_id AS first_user, nu AS second_user,
       ts AS first_ts, nts AS second_ts
FROM n WHERE state = 'fail' AND ns = 'fail' AND nts - ts < 2
