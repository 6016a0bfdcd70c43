-- Distinct dimension sites with their targets for the latest event_date's month and day type.
WITH params AS (
    SELECT strftime(d, '%Y%m') AS period,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekdays' END AS day_type
    FROM (SELECT max(event_date) AS d FROM order_detail)
), x AS (
    SELECT DISTINCT branch, wok, sto FROM territory_ref
), tg AS (
    SELECT territory,
        CASE WHEN target_io IS NULL THEN NULL
             WHEN regexp_extract(target_io, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) = '' THEN 0.0
             ELSE CAST(regexp_extract(target_io, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) AS DOUBLE) END AS target_io,
        CASE WHEN target_re IS NULL THEN NULL
             WHEN regexp_extract(target_re, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) = '' THEN 0.0
             ELSE CAST(regexp_extract(target_re, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) AS DOUBLE) END AS target_re,
        CASE WHEN target_ps IS NULL THEN NULL
             WHEN regexp_extract(target_ps, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) = '' THEN 0.0
             ELSE CAST(regexp_extract(target_ps, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) AS DOUBLE) END AS target_ps
    FROM site_targets, params p
    WHERE periode = p.period AND flag_days = p.day_type
)
SELECT x.branch, x.wok, x.sto, tg.target_io, tg.target_re, tg.target_ps
FROM x LEFT JOIN tg ON x.sto = tg.territory
