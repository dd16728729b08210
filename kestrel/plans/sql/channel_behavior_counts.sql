SELECT 'channel' AS level, channel, behavior, count(*) AS cnt FROM marketing_events GROUP BY channel, behavior
UNION ALL
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS channel, behavior, count(*) AS cnt
FROM marketing_events GROUP BY behavior
