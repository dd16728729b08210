WITH f AS (SELECT pos, op, ts_ms, source.tbl AS tbl,
                  CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
                  after.name AS name, after.phone_num AS phone_num FROM customer_changes),
d AS (SELECT * FROM f WHERE tbl = 'customers'),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1)
SELECT id, name, phone_num FROM l WHERE op <> 'd'
