-- Monthly milestone counts for every territory level and choice of splits, each combination counted on its own.
WITH scope AS (
    SELECT *, CASE WHEN lower(product_commercial_name) LIKE '%orbit%' OR lower(product_commercial_name) LIKE '%eznet%' THEN 'alt'
                   WHEN product_commercial_name IS NOT NULL THEN 'core' END AS product_class
    FROM order_detail WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
), reached AS (
    SELECT *, io_ts AS ts, 'io' AS milestone FROM scope
    UNION ALL SELECT *, re_ts, 're' FROM scope
    UNION ALL SELECT *, ps_ts, 'ps' FROM scope
), combinations AS (
    SELECT * FROM (VALUES ('region', 0), ('branch', 1), ('area', 2), ('site', 3)) l(level, depth),
                  (VALUES (false), (true)) a(by_class), (VALUES (false), (true)) b(by_channel), (VALUES (false), (true)) c(by_segment)
)
SELECT strftime(ts, '%Y%m') AS period, level, by_class, by_channel, by_segment,
       CASE WHEN depth >= 1 THEN branch END AS branch, CASE WHEN depth >= 2 THEN wok END AS wok, CASE WHEN depth >= 3 THEN sto_co END AS sto_co,
       CASE WHEN by_class THEN product_class END AS product_class, CASE WHEN by_channel THEN order_channel END AS order_channel,
       CASE WHEN by_segment THEN segmentation END AS segmentation,
       count(*) FILTER (WHERE milestone = 'io') AS io, count(*) FILTER (WHERE milestone = 're') AS re, count(*) FILTER (WHERE milestone = 'ps') AS ps
FROM reached, combinations
WHERE ts IS NOT NULL
GROUP BY ALL
