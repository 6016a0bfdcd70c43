-- Distinct dimension rows, flagged when the site has more than one distinct (branch, wok) pair.
WITH rows AS (SELECT DISTINCT regional, branch, wok, sto FROM territory_ref),
conflicts AS (
    SELECT sto FROM (SELECT DISTINCT sto, branch, wok FROM territory_ref) GROUP BY sto HAVING count(*) > 1
)
SELECT r.regional, r.branch, r.wok, r.sto,
       EXISTS (SELECT 1 FROM conflicts c WHERE c.sto IS NOT DISTINCT FROM r.sto) AS conflict
FROM rows r
