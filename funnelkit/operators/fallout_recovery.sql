-- Orders that fell out, joined to later orders of the same service.
WITH scope AS (
    SELECT DISTINCT ON (order_id) * FROM order_detail WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
), fell AS (
    SELECT f.order_id, any_value(f.branch) AS branch, any_value(f.fallout_category) AS fallout_category, any_value(f.fallout_reason) AS fallout_reason,
           count(r.order_id) AS retries, min(r.ps_ts) FILTER (WHERE r.ps_ts > f.fallout_ts) AS recovery, any_value(f.fallout_ts) AS fallout_ts
    FROM scope f LEFT JOIN scope r ON r.service_id = f.service_id AND r.order_id <> f.order_id AND r.io_ts > f.fallout_ts
    WHERE f.fallout_ts IS NOT NULL AND f.ps_ts IS NULL
    GROUP BY f.order_id
)
SELECT branch, fallout_category, fallout_reason, count(*) AS fallen_out, count(*) FILTER (WHERE retries > 0) AS retried,
       count(recovery) AS recovered, avg((epoch_us(recovery) - epoch_us(fallout_ts)) / 3.6e9) AS mean_recovery_hours
FROM fell GROUP BY ALL
