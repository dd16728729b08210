WITH p AS (SELECT id, list_filter(string_split(id, '_'), lambda x: x <> '') AS parts
           FROM (SELECT DISTINCT id FROM temperatures)),
u AS (SELECT id, unnest(parts) AS word, unnest(range(len(parts))) AS pos FROM p)
SELECT id, CAST(pos AS INTEGER) AS pos, word, CAST(length(word) AS INTEGER) AS length FROM u
