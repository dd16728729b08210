SELECT seq, count(*) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_count
FROM user_behavior WHERE behavior = 'pv'
