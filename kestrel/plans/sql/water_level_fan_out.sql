SELECT seq, 'plus_1' AS variant, vc + 1 AS value FROM water_levels
UNION ALL SELECT seq, 'plus_1000' AS variant, vc + 1000 AS value FROM water_levels
