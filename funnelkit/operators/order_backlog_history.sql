WITH days AS (
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS report_date FROM order_detail
), entered AS (
    SELECT DISTINCT order_id, branch, io_ts, re_ts, ps_ts, completed_ts, fallout_ts FROM order_detail
    WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND io_ts IS NOT NULL
), standing AS (
    SELECT *, CAST(report_date + 1 AS TIMESTAMP) AS midnight FROM days, entered
)
SELECT report_date, branch, CASE WHEN re_ts < midnight THEN 'RE' ELSE 'IO' END AS stage, count(*) AS open_orders,
       CAST(sum(epoch_us(midnight) - epoch_us(io_ts)) AS DOUBLE) / count(*) / 3.6e9 AS mean_age_hours, min(io_ts) AS oldest_io_ts
FROM standing
WHERE io_ts < midnight AND NOT coalesce(ps_ts < midnight, false)
  AND NOT coalesce(completed_ts < midnight, false) AND NOT coalesce(fallout_ts < midnight, false)
GROUP BY ALL
