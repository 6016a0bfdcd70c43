-- For every day from the first to the last event_date: one scope IO order per service (NULL one group).
SELECT report_date, service_id, order_id, sto_co, io_ts, last_update
FROM (
    SELECT *, CAST(io_ts AS DATE) AS report_date,
           row_number() OVER (PARTITION BY CAST(io_ts AS DATE), service_id
                              ORDER BY last_update DESC NULLS LAST, order_id DESC) AS rn
    FROM order_detail
    WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND io_ts IS NOT NULL
      AND CAST(io_ts AS DATE) BETWEEN (SELECT min(event_date) FROM order_detail)
                                  AND (SELECT max(event_date) FROM order_detail)
)
WHERE rn = 1
