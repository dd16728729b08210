SELECT id, ts, vc FROM water_levels
