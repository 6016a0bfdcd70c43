-- Milestones on which the event stream and the order table disagree.
WITH o AS (SELECT DISTINCT ON (order_id) order_id, io_ts, re_ts, ps_ts FROM order_detail),
fact AS (
    SELECT order_id, 'IO' AS milestone, io_ts AS fact_ts FROM o WHERE io_ts IS NOT NULL
    UNION ALL SELECT order_id, 'RE', re_ts FROM o WHERE re_ts IS NOT NULL
    UNION ALL SELECT order_id, 'PS', ps_ts FROM o WHERE ps_ts IS NOT NULL
), ev AS (
    SELECT order_id, milestone, min(event_ts) AS event_ts
    FROM (SELECT DISTINCT ON (event_id) * FROM order_milestones)
    WHERE milestone IN ('IO', 'RE', 'PS')
    GROUP BY order_id, milestone
), j AS (
    SELECT coalesce(f.order_id, e.order_id) AS order_id, coalesce(f.milestone, e.milestone) AS milestone,
           f.fact_ts, e.event_ts
    FROM fact f FULL OUTER JOIN ev e ON f.order_id = e.order_id AND f.milestone = e.milestone
)
SELECT order_id, milestone, fact_ts, event_ts,
       CASE WHEN event_ts IS NULL THEN 'no_event' WHEN fact_ts IS NULL THEN 'no_fact' ELSE 'time_differs' END AS status
FROM j
WHERE event_ts IS NULL OR fact_ts IS NULL OR fact_ts <> event_ts
