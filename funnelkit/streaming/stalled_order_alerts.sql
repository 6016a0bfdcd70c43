WITH entries AS (
    SELECT order_id, sto_co, branch, event_ts AS io_ts FROM order_milestones
    WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND milestone = 'IO'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, event_id) = 1
), services AS (
    SELECT order_id, min(event_ts) AS ps_ts FROM order_milestones WHERE milestone = 'PS' GROUP BY order_id
)
SELECT order_id, sto_co, branch, io_ts, io_ts + INTERVAL 7 DAY AS deadline, ps_ts
FROM entries LEFT JOIN services USING (order_id)
WHERE io_ts + INTERVAL 7 DAY <= (SELECT max(event_ts) FROM order_milestones) AND (ps_ts IS NULL OR ps_ts > io_ts + INTERVAL 7 DAY)
