SELECT DISTINCT id, proc_ms + 5000 AS fire_ms FROM water_levels
