-- Units and money per brand.
SELECT
    product_brand,
    sum(order_total_purchases)::BIGINT AS total_sales,
    sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS total_amount
FROM gold_orders JOIN gold_products USING (product_id)
GROUP BY product_brand
ORDER BY total_sales DESC NULLS LAST, product_brand NULLS LAST
