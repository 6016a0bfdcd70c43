-- Current order state: the winning change per order unless the snapshot row is later.
WITH snap AS (SELECT DISTINCT ON (order_id) * FROM order_detail),
win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_update DESC, change_id DESC) AS rn
        FROM order_changes) WHERE rn = 1
), j AS (
    SELECT s.order_id AS s_id, w.order_id AS w_id,
           w.order_id IS NOT NULL AND (s.order_id IS NULL OR s.last_update IS NULL OR w.last_update >= s.last_update) AS take,
           s.sto_co AS s_sto_co, s.branch AS s_branch, s.wok AS s_wok, s.region AS s_region, s.order_type AS s_order_type,
           s.service_id AS s_service_id, s.product_commercial_name AS s_product, s.io_ts AS s_io_ts, s.re_ts AS s_re_ts,
           s.ps_ts AS s_ps_ts, s.order_status AS s_order_status, s.process_state AS s_process_state,
           s.last_update AS s_last_update, w.*
    FROM snap s FULL OUTER JOIN win w ON s.order_id = w.order_id
)
SELECT coalesce(w_id, s_id) AS order_id,
    CASE WHEN take THEN sto_co ELSE s_sto_co END AS sto_co,
    CASE WHEN take THEN branch ELSE s_branch END AS branch,
    CASE WHEN take THEN wok ELSE s_wok END AS wok,
    CASE WHEN take THEN region ELSE s_region END AS region,
    CASE WHEN take THEN order_type ELSE s_order_type END AS order_type,
    CASE WHEN take THEN service_id ELSE s_service_id END AS service_id,
    CASE WHEN take THEN product_commercial_name ELSE s_product END AS product_commercial_name,
    CASE WHEN take THEN io_ts ELSE s_io_ts END AS io_ts,
    CASE WHEN take THEN re_ts ELSE s_re_ts END AS re_ts,
    CASE WHEN take THEN ps_ts ELSE s_ps_ts END AS ps_ts,
    CASE WHEN take THEN order_status ELSE s_order_status END AS order_status,
    CASE WHEN take THEN process_state ELSE s_process_state END AS process_state,
    CASE WHEN take THEN last_update ELSE s_last_update END AS last_update,
    CASE WHEN take THEN 'change' ELSE 'snapshot' END AS source
FROM j
