SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.receipt_ts, r.pay_channel, p.pay_seq, r.receipt_seq FROM (SELECT tx_id, order_id, ts AS pay_ts, seq AS pay_seq FROM order_events WHERE event_type = 'pay') p JOIN (SELECT tx_id, ts AS receipt_ts, pay_channel, seq AS receipt_seq FROM receipts) r ON p.tx_id = r.tx_id AND r.receipt_ts BETWEEN p.pay_ts - 10 AND p.pay_ts + 10
