-- The ten product types with the most orders.
WITH totals AS (
    SELECT product_type, count(*) AS total_orders
    FROM gold_orders JOIN gold_products USING (product_id)
    GROUP BY product_type
)
SELECT (row_number() OVER ranking)::INTEGER AS place, *
FROM totals
WINDOW ranking AS (ORDER BY total_orders DESC NULLS LAST, product_type NULLS LAST)
ORDER BY place
LIMIT 10
