SELECT id, seq AS fire_seq, CAST(1 AS BIGINT) AS cnt, vc AS sum_vc FROM water_levels
