-- Order-table (sto_co, branch, wok) triples the dimension lacks or places under another parent.
WITH triples AS (
    SELECT sto_co, branch, wok, count(*) AS n_rows FROM order_detail GROUP BY sto_co, branch, wok
), flagged AS (
    SELECT t.*,
        CASE WHEN NOT EXISTS (SELECT 1 FROM territory_ref d WHERE d.sto = t.sto_co) THEN 'missing'
             WHEN NOT EXISTS (SELECT 1 FROM territory_ref d
                              WHERE d.sto IS NOT DISTINCT FROM t.sto_co AND d.branch IS NOT DISTINCT FROM t.branch
                                AND d.wok IS NOT DISTINCT FROM t.wok) THEN 'parent_differs' END AS issue,
        EXISTS (SELECT 1 FROM territory_ref d
                WHERE upper(regexp_replace(d.sto, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'))
                    = upper(regexp_replace(t.sto_co, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'))) AS near_match
    FROM triples t
)
SELECT sto_co, branch, wok, issue, near_match, n_rows FROM flagged WHERE issue IS NOT NULL
