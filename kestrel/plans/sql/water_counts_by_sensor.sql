SELECT id, count(*) AS cnt FROM water_levels GROUP BY id
