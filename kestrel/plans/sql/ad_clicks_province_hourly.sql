SELECT trim(province) AS province, (ts - (((ts) % 3600) + 3600) % 3600) AS window_start, (ts - (((ts) % 3600) + 3600) % 3600) + 3600 AS window_end,
       count(*) AS clicks, count(DISTINCT ad_id) AS ads, count(DISTINCT user_id) AS users
FROM ad_clicks GROUP BY ALL
