WITH n AS (SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS nts FROM logins)
SELECT user_id, seq, ts, ip FROM n WHERE state = 'fail' AND (nts IS NULL OR nts - ts >= 2)
