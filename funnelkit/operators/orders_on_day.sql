-- Scope rows whose io_ts falls on the latest event_date.
SELECT order_id, service_id, sto_co, region, order_type, io_ts, last_update
FROM order_detail
WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
  AND CAST(io_ts AS DATE) = (SELECT max(event_date) FROM order_detail)
