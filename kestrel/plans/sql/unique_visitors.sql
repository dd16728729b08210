SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'
