WITH clicks AS (SELECT user_id, ts, min(ad_id) AS ad_id FROM ad_clicks GROUP BY ALL),
buys AS (SELECT user_id, ts FROM user_behavior WHERE behavior = 'buy'),
credited AS (SELECT c.ad_id, count(*) AS purchases, count(DISTINCT b.user_id) AS buyers
             FROM buys b ASOF LEFT JOIN clicks c ON b.user_id = c.user_id AND b.ts >= c.ts GROUP BY ALL),
counts AS (SELECT ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL)
SELECT coalesce(a.ad_id, c.ad_id) AS ad_id, coalesce(a.clicks, 0) AS clicks, coalesce(c.purchases, 0) AS purchases,
       coalesce(c.buyers, 0) AS buyers
FROM counts a FULL JOIN credited c ON a.ad_id = c.ad_id
