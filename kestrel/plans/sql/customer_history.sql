WITH RECURSIVE log AS (
  SELECT DISTINCT pos, op = 'd' AS gone, ts_ms, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
         after.name AS name, after.phone_num AS phone_num
  FROM customer_changes WHERE source.tbl = 'customers'),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS n FROM log WHERE id IS NOT NULL),
-- Carry the open version from record to record: opened is the position that opened it, null while none is open.
walk AS (
  SELECT id, n, pos, ts_ms, CASE WHEN NOT gone THEN pos END AS opened, name, phone_num FROM numbered WHERE n = 1
  UNION ALL
  SELECT r.id, r.n, r.pos, r.ts_ms,
         CASE WHEN r.gone THEN NULL
              WHEN w.opened IS NOT NULL AND r.name IS NOT DISTINCT FROM w.name AND r.phone_num IS NOT DISTINCT FROM w.phone_num
              THEN w.opened ELSE r.pos END, r.name, r.phone_num
  FROM walk w JOIN numbered r ON r.id = w.id AND r.n = w.n + 1),
versions AS (SELECT * FROM walk WHERE opened = pos)
SELECT v.id, v.name, v.phone_num, v.pos AS from_pos, v.ts_ms AS valid_from,
       (SELECT arg_min(w.ts_ms, w.n) FROM walk w WHERE w.id = v.id AND w.n > v.n AND w.opened IS DISTINCT FROM v.pos) AS valid_to,
       NOT EXISTS (SELECT 1 FROM walk w WHERE w.id = v.id AND w.n > v.n AND w.opened IS DISTINCT FROM v.pos) AS is_current
FROM versions v
