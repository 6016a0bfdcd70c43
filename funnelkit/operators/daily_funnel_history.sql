-- Nine counts per (day, site group) over all history, non-empty combinations only.
WITH scope AS (
    SELECT o.*, lower(product_commercial_name) LIKE '%orbit%' OR lower(product_commercial_name) LIKE '%eznet%' AS is_alt
    FROM order_detail o WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
), ev AS (
    SELECT branch, wok, sto_co, is_alt, 'io' AS m, CAST(io_ts AS DATE) AS d FROM scope WHERE io_ts IS NOT NULL
    UNION ALL SELECT branch, wok, sto_co, is_alt, 're', CAST(re_ts AS DATE) FROM scope WHERE re_ts IS NOT NULL
    UNION ALL SELECT branch, wok, sto_co, is_alt, 'ps', CAST(ps_ts AS DATE) FROM scope WHERE ps_ts IS NOT NULL
)
SELECT d AS report_date, branch, wok, sto_co,
    count(*) FILTER (WHERE m = 'io') AS io, count(*) FILTER (WHERE m = 're') AS re,
    count(*) FILTER (WHERE m = 'ps') AS ps,
    count(*) FILTER (WHERE m = 'io' AND NOT is_alt) AS io_core, count(*) FILTER (WHERE m = 're' AND NOT is_alt) AS re_core,
    count(*) FILTER (WHERE m = 'ps' AND NOT is_alt) AS ps_core,
    count(*) FILTER (WHERE m = 'io' AND is_alt) AS io_alt, count(*) FILTER (WHERE m = 're' AND is_alt) AS re_alt,
    count(*) FILTER (WHERE m = 'ps' AND is_alt) AS ps_alt
FROM ev
GROUP BY d, branch, wok, sto_co
