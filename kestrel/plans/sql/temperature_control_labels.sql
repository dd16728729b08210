SELECT t.seq, t.id, t.ts, t.temperature, CASE WHEN c.flag = '1' THEN '1' ELSE 'other' END AS label
FROM temperatures t ASOF LEFT JOIN control_flags c ON t.ts >= c.ts
