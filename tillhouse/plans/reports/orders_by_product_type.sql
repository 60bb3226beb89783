-- Orders per product type.
SELECT product_type, count(*) AS total_orders
FROM gold_orders JOIN gold_products USING (product_id)
GROUP BY product_type
ORDER BY total_orders DESC NULLS LAST, product_type NULLS LAST
