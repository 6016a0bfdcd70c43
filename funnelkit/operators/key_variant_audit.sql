-- Stored key values whose white-space- and case-normalised form is shared with another stored value.
WITH stacked AS (
    SELECT 'region' AS column_name, region AS stored_value FROM order_detail
    UNION ALL SELECT 'order_type', order_type FROM order_detail
    UNION ALL SELECT 'sto_co', sto_co FROM order_detail
    UNION ALL SELECT 'product_commercial_name', product_commercial_name FROM order_detail
), vals AS (
    SELECT column_name, stored_value, count(*) AS n_rows,
           upper(trim(regexp_replace(stored_value, '[\s\pZ\x{85}\x{0B}]+', ' ', 'g'))) AS norm_value
    FROM stacked WHERE stored_value IS NOT NULL
    GROUP BY column_name, stored_value
)
SELECT column_name, norm_value, stored_value, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, norm_value) AS variants FROM vals)
WHERE variants >= 2
