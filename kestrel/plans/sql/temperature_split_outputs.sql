SELECT 'high' AS tag, seq, id, ts, temperature FROM temperatures WHERE temperature > 30
UNION ALL
SELECT 'main' AS tag, seq, id, ts, temperature FROM temperatures
WHERE temperature IS NULL OR NOT (temperature > 30)
