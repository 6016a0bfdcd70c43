-- One order row per service_id (NULL one group): latest last_update (NULL last), then highest order_id.
SELECT service_id, order_id, sto_co, order_status, io_ts, ps_ts, last_update
FROM (
    SELECT *, row_number() OVER (PARTITION BY service_id
                                 ORDER BY last_update DESC NULLS LAST, order_id DESC) AS rn
    FROM order_detail
)
WHERE rn = 1
