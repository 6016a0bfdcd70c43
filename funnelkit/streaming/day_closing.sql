-- Closed-day counts: events late against the running maximum of earlier arrivals are left out,
-- and only days whose end plus 375 minutes is not after the stream's latest event_ts are emitted.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM order_milestones
), seen AS (
    SELECT *, max(event_ts) OVER (ORDER BY ingest_ts, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM ev
), kept AS (
    SELECT *, lower(product_commercial_name) LIKE '%orbit%' OR lower(product_commercial_name) LIKE '%eznet%' AS is_alt
    FROM seen
    WHERE NOT coalesce(CAST(event_ts AS DATE) + INTERVAL 1 DAY + INTERVAL 375 MINUTE <= seen_max, false)
      AND region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND milestone IN ('IO', 'RE', 'PS')
)
SELECT CAST(event_ts AS DATE) AS report_date, branch, wok, sto_co,
    count(*) FILTER (WHERE milestone = 'IO') AS io, count(*) FILTER (WHERE milestone = 'RE') AS re,
    count(*) FILTER (WHERE milestone = 'PS') AS ps,
    count(*) FILTER (WHERE milestone = 'IO' AND NOT is_alt) AS io_core,
    count(*) FILTER (WHERE milestone = 'RE' AND NOT is_alt) AS re_core,
    count(*) FILTER (WHERE milestone = 'PS' AND NOT is_alt) AS ps_core,
    count(*) FILTER (WHERE milestone = 'IO' AND is_alt) AS io_alt,
    count(*) FILTER (WHERE milestone = 'RE' AND is_alt) AS re_alt,
    count(*) FILTER (WHERE milestone = 'PS' AND is_alt) AS ps_alt
FROM kept
WHERE CAST(event_ts AS DATE) + INTERVAL 1 DAY + INTERVAL 375 MINUTE <= (SELECT max(event_ts) FROM ev)
GROUP BY CAST(event_ts AS DATE), branch, wok, sto_co
