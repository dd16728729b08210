WITH marked AS (SELECT id, ts - ((ts % 15) + 15) % 15 AS window_start, temperature,
                       max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM temperatures),
split AS (SELECT *, coalesce(mark - 2 >= window_start + 15 + 1, false) AS late FROM marked)
SELECT id, window_start, window_start + 15 AS window_end, count(*) FILTER (NOT late) AS stream_cnt,
       sum(temperature) FILTER (NOT late) AS stream_sum, count(*) FILTER (late) AS late_cnt,
       count(*) AS cnt, sum(temperature) AS sum_temperature
FROM split GROUP BY id, window_start
