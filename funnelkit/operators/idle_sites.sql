-- EAST dimension sites whose sto equals no scope row's sto_co on any date.
SELECT DISTINCT branch, wok, sto
FROM territory_ref t
WHERE regional = 'EAST'
  AND NOT EXISTS (SELECT 1 FROM order_detail o
                  WHERE o.region IN ('EAST', 'EAST-ALT') AND o.order_type = 'NEW SALES' AND o.sto_co = t.sto)
