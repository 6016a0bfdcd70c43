-- Day-to-date counts at each hourly run (10:15 .. 23:15, next day 08:15) for every active day and site group.
WITH scope AS (
    SELECT * FROM order_detail WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
), ev AS (
    SELECT branch, wok, sto_co, 'io' AS m, io_ts AS ts FROM scope WHERE io_ts IS NOT NULL
    UNION ALL SELECT branch, wok, sto_co, 're', re_ts FROM scope WHERE re_ts IS NOT NULL
    UNION ALL SELECT branch, wok, sto_co, 'ps', ps_ts FROM scope WHERE ps_ts IS NOT NULL
), days AS (
    SELECT DISTINCT CAST(ts AS DATE) AS d, branch, wok, sto_co FROM ev
), ticks AS (
    SELECT d, branch, wok, sto_co,
           CASE WHEN i < 14 THEN CAST(d AS TIMESTAMP) + to_hours(10 + i) + to_minutes(15)
                ELSE CAST(d AS TIMESTAMP) + to_days(1) + to_hours(8) + to_minutes(15) END AS tick
    FROM days, range(0, 15) r(i)
)
SELECT t.d AS report_date, t.tick, t.branch, t.wok, t.sto_co,
       count(*) FILTER (WHERE e.m = 'io') AS io, count(*) FILTER (WHERE e.m = 're') AS re,
       count(*) FILTER (WHERE e.m = 'ps') AS ps
FROM ticks t
LEFT JOIN ev e ON CAST(e.ts AS DATE) = t.d AND e.ts <= t.tick AND e.branch IS NOT DISTINCT FROM t.branch
     AND e.wok IS NOT DISTINCT FROM t.wok AND e.sto_co IS NOT DISTINCT FROM t.sto_co
GROUP BY t.d, t.tick, t.branch, t.wok, t.sto_co
