WITH ids AS (SELECT DISTINCT id FROM temperatures),
h AS (SELECT id, list_reduce([CAST(0 AS BIGINT)] || list_transform(string_split(id, ''), lambda c: CAST(unicode(c) AS BIGINT)),
        lambda a, u: ((((a * 31 + u + 2147483648) % 4294967296) + 4294967296) % 4294967296) - 2147483648) AS h
      FROM ids WHERE id <> '')
SELECT id, CAST(((((h * 13 + 2147483648) % 4294967296) + 4294967296) % 4294967296) - 2147483648 AS INTEGER) AS hash
FROM h
UNION ALL SELECT id, 0 AS hash FROM ids WHERE id = ''
