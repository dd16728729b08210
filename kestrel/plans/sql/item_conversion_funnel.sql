WITH first_views AS (SELECT item_id, user_id, min(ts) AS seen FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL)
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT CASE WHEN b.behavior = 'cart' THEN v.user_id END) AS carted,
       count(DISTINCT CASE WHEN b.behavior = 'buy' THEN v.user_id END) AS bought,
       count(DISTINCT CASE WHEN b.behavior = 'buy' THEN v.user_id END) / count(DISTINCT v.user_id) AS conversion
FROM first_views v LEFT JOIN user_behavior b ON b.item_id = v.item_id AND b.user_id = v.user_id AND b.ts >= v.seen
GROUP BY v.item_id
