-- Per site group of scope rows (all dates), milestone counts on the latest event_date by product class.
WITH p AS (SELECT max(event_date) AS d FROM order_detail),
scope AS (
    SELECT o.*, lower(product_commercial_name) LIKE '%orbit%' OR lower(product_commercial_name) LIKE '%eznet%' AS is_alt
    FROM order_detail o WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
)
SELECT branch, wok, sto_co,
    count(CASE WHEN CAST(io_ts AS DATE) = p.d THEN 1 END) AS io,
    count(CASE WHEN CAST(re_ts AS DATE) = p.d THEN 1 END) AS re,
    count(CASE WHEN CAST(ps_ts AS DATE) = p.d THEN 1 END) AS ps,
    count(CASE WHEN CAST(io_ts AS DATE) = p.d AND NOT is_alt THEN 1 END) AS io_core,
    count(CASE WHEN CAST(re_ts AS DATE) = p.d AND NOT is_alt THEN 1 END) AS re_core,
    count(CASE WHEN CAST(ps_ts AS DATE) = p.d AND NOT is_alt THEN 1 END) AS ps_core,
    count(CASE WHEN CAST(io_ts AS DATE) = p.d AND is_alt THEN 1 END) AS io_alt,
    count(CASE WHEN CAST(re_ts AS DATE) = p.d AND is_alt THEN 1 END) AS re_alt,
    count(CASE WHEN CAST(ps_ts AS DATE) = p.d AND is_alt THEN 1 END) AS ps_alt
FROM scope, p
GROUP BY branch, wok, sto_co
