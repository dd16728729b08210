WITH c AS (SELECT order_id, min(ts) AS created FROM order_events WHERE event_type = 'create' GROUP BY order_id),
ids AS (SELECT DISTINCT order_id FROM order_events),
p AS (SELECT i.order_id, c.created,
             min(e.ts) AS pay_ts, arg_min(e.tx_id, e.ts) AS tx_id
      FROM ids i LEFT JOIN c ON c.order_id = i.order_id
      LEFT JOIN order_events e ON e.order_id = i.order_id AND e.event_type = 'pay'
           AND (c.created IS NULL OR e.ts >= c.created)
      GROUP BY i.order_id, c.created)
SELECT order_id,
       CASE WHEN created IS NULL THEN 'pay_without_create'
            WHEN pay_ts IS NOT NULL AND pay_ts - created <= 900 THEN 'paid' ELSE 'timeout' END AS status,
       created AS create_ts, pay_ts, tx_id
FROM p
