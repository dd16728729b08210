SELECT ip, (ts - (((ts) % 3600) + 3600) % 3600) AS window_start, (ts - (((ts) % 3600) + 3600) % 3600) + 3600 AS window_end,
       count(*) AS fails, count(DISTINCT user_id) AS accounts
FROM logins WHERE state = 'fail' GROUP BY ALL
