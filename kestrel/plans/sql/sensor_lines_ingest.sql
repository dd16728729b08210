WITH 
parts AS (SELECT line_no, line, string_split(line, ',') AS p FROM sensor_lines),
f AS (SELECT line_no, line, len(p) AS n,
             regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS pid,
             regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS pts,
             regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS ptemp FROM parts),
v AS (SELECT * FROM f WHERE n = 3 AND length(pid) > 0 AND regexp_full_match(pts, '[0-9]+')
      AND TRY_CAST(pts AS BIGINT) IS NOT NULL AND regexp_full_match(ptemp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
SELECT line_no, pid AS id,
       CASE WHEN CAST(pts AS BIGINT) < 100000000000 THEN CAST(pts AS BIGINT) * 1000 ELSE CAST(pts AS BIGINT) END AS ts_ms,
       CAST(ptemp AS DOUBLE) AS temperature
FROM v
