-- (order_id, last_update) pairs held by several distinct changes whose content differs.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM order_changes)
SELECT order_id, last_update, count(DISTINCT change_id) AS n_changes, max(change_id) AS winner_change_id
FROM c
GROUP BY order_id, last_update
HAVING count(DISTINCT change_id) >= 2
   AND count(DISTINCT row(sto_co, branch, wok, region, order_type, service_id, product_commercial_name,
                          io_ts, re_ts, ps_ts, order_status, process_state)) >= 2
