WITH RECURSIVE u AS (
  SELECT tx_id, 0 AS side, seq, ts, order_id, CAST(NULL AS VARCHAR) AS pay_channel
  FROM order_events WHERE event_type = 'pay'
  UNION ALL SELECT tx_id, 1 AS side, seq, ts, CAST(NULL AS BIGINT) AS order_id, pay_channel FROM receipts),
o AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY seq, side) AS rn FROM u),
st AS (
  SELECT tx_id, CAST(0 AS BIGINT) AS rn,
         CAST(NULL AS BIGINT) AS p_seq, CAST(NULL AS BIGINT) AS p_ts, CAST(NULL AS BIGINT) AS p_oid,
         CAST(NULL AS BIGINT) AS r_seq, CAST(NULL AS BIGINT) AS r_ts, CAST(NULL AS VARCHAR) AS r_ch,
         CAST(NULL AS BIGINT) AS e_pseq, CAST(NULL AS BIGINT) AS e_pts, CAST(NULL AS BIGINT) AS e_oid,
         CAST(NULL AS BIGINT) AS e_rseq, CAST(NULL AS BIGINT) AS e_rts, CAST(NULL AS VARCHAR) AS e_ch
  FROM (SELECT DISTINCT tx_id FROM o)
  UNION ALL
  SELECT s.tx_id, o.rn,
    CASE WHEN o.side = 0 AND s.r_seq IS NULL THEN o.seq END,
    CASE WHEN o.side = 0 AND s.r_seq IS NULL THEN o.ts END,
    CASE WHEN o.side = 0 AND s.r_seq IS NULL THEN o.order_id END,
    CASE WHEN o.side = 1 AND s.p_seq IS NULL THEN o.seq END,
    CASE WHEN o.side = 1 AND s.p_seq IS NULL THEN o.ts END,
    CASE WHEN o.side = 1 AND s.p_seq IS NULL THEN o.pay_channel END,
    CASE WHEN o.side = 0 AND s.r_seq IS NOT NULL THEN o.seq WHEN o.side = 1 AND s.p_seq IS NOT NULL THEN s.p_seq END,
    CASE WHEN o.side = 0 AND s.r_seq IS NOT NULL THEN o.ts WHEN o.side = 1 AND s.p_seq IS NOT NULL THEN s.p_ts END,
    CASE WHEN o.side = 0 AND s.r_seq IS NOT NULL THEN o.order_id WHEN o.side = 1 AND s.p_seq IS NOT NULL THEN s.p_oid END,
    CASE WHEN o.side = 0 AND s.r_seq IS NOT NULL THEN s.r_seq WHEN o.side = 1 AND s.p_seq IS NOT NULL THEN o.seq END,
    CASE WHEN o.side = 0 AND s.r_seq IS NOT NULL THEN s.r_ts WHEN o.side = 1 AND s.p_seq IS NOT NULL THEN o.ts END,
    CASE WHEN o.side = 0 AND s.r_seq IS NOT NULL THEN s.r_ch WHEN o.side = 1 AND s.p_seq IS NOT NULL THEN o.pay_channel END
  FROM st s JOIN o ON o.tx_id = s.tx_id AND o.rn = s.rn + 1)
SELECT tx_id, e_oid AS order_id, e_pts AS pay_ts, e_rts AS receipt_ts, e_ch AS pay_channel,
       e_pseq AS pay_seq, e_rseq AS receipt_seq
FROM st WHERE e_pseq IS NOT NULL
