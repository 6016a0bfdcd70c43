WITH states AS (
    SELECT DISTINCT ON (order_id) order_id, last_update, NULL::BIGINT AS change_id, sto_co, branch, wok, region, order_type, service_id,
           product_commercial_name, io_ts, re_ts, ps_ts, order_status, process_state
    FROM order_detail
    UNION ALL
    SELECT DISTINCT ON (change_id) order_id, last_update, change_id, sto_co, branch, wok, region, order_type, service_id,
           product_commercial_name, io_ts, re_ts, ps_ts, order_status, process_state
    FROM order_changes
), kept AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY order_id, last_update ORDER BY change_id DESC NULLS LAST) = 1
), timed AS (
    SELECT *, lead(last_update) OVER (PARTITION BY order_id ORDER BY last_update NULLS FIRST) AS valid_to FROM kept
)
SELECT order_id, last_update AS valid_from, valid_to, valid_to IS NULL AS is_current,
       CASE WHEN change_id IS NULL THEN 'snapshot' ELSE 'change' END AS source,
       sto_co, branch, wok, region, order_type, service_id, product_commercial_name, io_ts, re_ts, ps_ts, order_status, process_state
FROM timed
