-- Each distinct product name with its class (alt patterns, any case) and row count.
SELECT product_commercial_name,
       CASE WHEN product_commercial_name IS NULL THEN NULL
            WHEN lower(product_commercial_name) LIKE '%orbit%' OR lower(product_commercial_name) LIKE '%eznet%' THEN 'alt'
            ELSE 'core' END AS product_class,
       count(*) AS n_rows
FROM order_detail
GROUP BY product_commercial_name
