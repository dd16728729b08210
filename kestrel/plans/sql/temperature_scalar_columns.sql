SELECT seq, CAST(length(id) AS INTEGER) AS id_length, replace(id, '_', '-') AS id_dash,
       string_split(id, '_')[2] AS id_part2, make_timestamp(ts * 1000000) AS event_time,
       CAST(((ts % 60) + 60) % 60 AS BIGINT) AS ts_mod_60, abs(temperature - 20) AS abs_delta
FROM temperatures
