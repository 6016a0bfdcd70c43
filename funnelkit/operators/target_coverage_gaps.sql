-- EAST sites with no target row, or more than one, for the latest event_date's month and day type.
WITH params AS (
    SELECT strftime(d, '%Y%m') AS period,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekdays' END AS day_type
    FROM (SELECT max(event_date) AS d FROM order_detail)
), sites AS (
    SELECT DISTINCT sto FROM territory_ref WHERE regional = 'EAST'
), n AS (
    SELECT s.sto, (SELECT count(*) FROM site_targets t, params p
                   WHERE t.territory = s.sto AND t.periode = p.period AND t.flag_days = p.day_type) AS n_targets
    FROM sites s
)
SELECT sto, n_targets, CASE WHEN n_targets = 0 THEN 'none' ELSE 'duplicate' END AS gap
FROM n WHERE n_targets <> 1
