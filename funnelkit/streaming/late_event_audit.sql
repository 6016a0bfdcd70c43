-- Per day, distinct late scope events and the longest arrival delay in whole minutes.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM order_milestones
), seen AS (
    SELECT *, max(event_ts) OVER (ORDER BY ingest_ts, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM ev
)
SELECT CAST(event_ts AS DATE) AS report_date, count(*) AS late_events,
       CAST(floor(max(epoch_us(ingest_ts) - epoch_us(event_ts)) / 60000000) AS BIGINT) AS max_delay_minutes
FROM seen
WHERE CAST(event_ts AS DATE) + INTERVAL 1 DAY + INTERVAL 375 MINUTE <= seen_max
  AND region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND milestone IN ('IO', 'RE', 'PS')
GROUP BY CAST(event_ts AS DATE)
