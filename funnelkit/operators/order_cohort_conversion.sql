WITH entered AS (
    SELECT DISTINCT order_id, branch, io_ts, CAST(date_trunc('week', io_ts) AS DATE) AS cohort_week,
           CASE WHEN re_ts >= io_ts THEN (epoch_us(re_ts) - epoch_us(io_ts)) // 86400000000 END AS re_lag,
           CASE WHEN ps_ts >= io_ts THEN (epoch_us(ps_ts) - epoch_us(io_ts)) // 86400000000 END AS ps_lag
    FROM order_detail WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND io_ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, branch, count(*) AS orders, max(io_ts) AS latest,
           unnest(generate_series(0, CAST(greatest(coalesce(max(re_lag), 0), coalesce(max(ps_lag), 0)) AS BIGINT))) AS day_no
    FROM entered GROUP BY cohort_week, branch
)
SELECT c.cohort_week, c.branch, CAST(c.day_no AS INT) AS day_no, c.orders,
       count(*) FILTER (re_lag <= day_no) AS re_orders, count(*) FILTER (ps_lag <= day_no) AS ps_orders,
       count(*) FILTER (re_lag <= day_no) / c.orders AS re_share, count(*) FILTER (ps_lag <= day_no) / c.orders AS ps_share,
       c.latest + to_days(CAST(c.day_no + 1 AS INT)) <= (SELECT max(last_update) FROM order_detail) AS complete
FROM cohorts c JOIN entered e ON e.cohort_week = c.cohort_week AND e.branch IS NOT DISTINCT FROM c.branch
GROUP BY c.cohort_week, c.branch, c.day_no, c.orders, c.latest
