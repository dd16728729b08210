WITH d AS (SELECT * FROM customer_changes QUALIFY row_number() OVER (PARTITION BY pos ORDER BY ts_ms) = 1)
SELECT pos, op, ts_ms, source.tbl AS tbl,
       CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
       CASE WHEN op = 'd' THEN before.name ELSE after.name END AS name,
       CASE WHEN op = 'd' THEN before.phone_num ELSE after.phone_num END AS phone_num,
       op = 'd' AS is_delete
FROM d WHERE source.tbl = 'customers'
