-- Mean units per order for each product type.
SELECT product_type, avg(order_total_purchases) AS avg_purchase
FROM gold_orders JOIN gold_products USING (product_id)
GROUP BY product_type
ORDER BY avg_purchase DESC NULLS LAST, product_type NULLS LAST
