SELECT id, ts, vc, seq FROM water_levels WHERE id = 'sensor_0'
