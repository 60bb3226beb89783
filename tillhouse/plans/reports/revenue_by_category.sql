-- Units and money per product category.
SELECT
    product_category,
    sum(order_total_purchases)::BIGINT AS total_revenue,
    sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS total_amount
FROM gold_orders JOIN gold_products USING (product_id)
GROUP BY product_category
ORDER BY total_revenue DESC NULLS LAST, product_category NULLS LAST
