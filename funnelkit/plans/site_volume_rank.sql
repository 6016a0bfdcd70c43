-- Site groups ranked by all-time scope order count, ties sharing a rank.
SELECT branch, wok, sto_co, count(*) AS n_orders,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rnk
FROM order_detail
WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
GROUP BY branch, wok, sto_co
