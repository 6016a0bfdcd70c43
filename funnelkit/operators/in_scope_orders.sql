-- Scope rows of the order table: the region's two spellings and new-sales orders, compared exactly.
SELECT order_id, sto_co, branch, wok, region, order_type, product_commercial_name, io_ts, re_ts, ps_ts
FROM order_detail
WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
