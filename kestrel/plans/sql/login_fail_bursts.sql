WITH o AS (
  SELECT *, lag(state) OVER (PARTITION BY user_id ORDER BY ts, seq) AS ps,
            lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS pt
  FROM logins),
b AS (
  SELECT *, sum(CASE WHEN state = 'fail' AND ps = 'fail' AND ts - pt < 2 THEN 0 ELSE 1 END)
            OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS burst
  FROM o)
SELECT user_id, arg_min(seq, (ts, seq)) AS first_seq, arg_max(seq, (ts, seq)) AS last_seq,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS fails
FROM b WHERE state = 'fail'
GROUP BY user_id, burst HAVING count(*) >= 2
