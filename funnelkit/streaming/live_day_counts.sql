-- Final live counts: distinct scope events per (event day, site group) by milestone and class.
WITH ev AS (
    SELECT *, lower(product_commercial_name) LIKE '%orbit%' OR lower(product_commercial_name) LIKE '%eznet%' AS is_alt
    FROM (SELECT DISTINCT ON (event_id) * FROM order_milestones)
    WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND milestone IN ('IO', 'RE', 'PS')
)
SELECT CAST(event_ts AS DATE) AS report_date, branch, wok, sto_co,
    count(*) FILTER (WHERE milestone = 'IO') AS io, count(*) FILTER (WHERE milestone = 'RE') AS re,
    count(*) FILTER (WHERE milestone = 'PS') AS ps,
    count(*) FILTER (WHERE milestone = 'IO' AND NOT is_alt) AS io_core,
    count(*) FILTER (WHERE milestone = 'RE' AND NOT is_alt) AS re_core,
    count(*) FILTER (WHERE milestone = 'PS' AND NOT is_alt) AS ps_core,
    count(*) FILTER (WHERE milestone = 'IO' AND is_alt) AS io_alt,
    count(*) FILTER (WHERE milestone = 'RE' AND is_alt) AS re_alt,
    count(*) FILTER (WHERE milestone = 'PS' AND is_alt) AS ps_alt
FROM ev
GROUP BY CAST(event_ts AS DATE), branch, wok, sto_co
