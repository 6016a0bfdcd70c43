-- Order duration text read leniently as hours, one row per order.
SELECT order_id, order_duration,
    CASE WHEN order_duration IS NULL THEN NULL
         WHEN regexp_extract(order_duration, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) = '' THEN 0.0
         ELSE CAST(regexp_extract(order_duration, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) AS DOUBLE) END AS hours
FROM (SELECT DISTINCT ON (order_id) order_id, order_duration FROM order_detail)
