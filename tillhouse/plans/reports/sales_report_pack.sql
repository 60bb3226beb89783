-- The nine sales reports, one below the other.
SELECT 'month' AS report, order_month AS label, sum(order_total_purchases)::DOUBLE AS measure
FROM gold_orders GROUP BY order_month
UNION ALL
SELECT 'payment', payment_method, count(*)
FROM gold_orders GROUP BY payment_method
UNION ALL
SELECT 'customer_avg', customer_id::VARCHAR, avg(order_total_purchases)
FROM gold_orders GROUP BY customer_id
UNION ALL
SELECT 'category', product_category, sum(order_total_purchases)
FROM gold_orders JOIN gold_products USING (product_id) GROUP BY product_category
UNION ALL
SELECT 'brand', product_brand, sum(order_total_purchases)
FROM gold_orders JOIN gold_products USING (product_id) GROUP BY product_brand
UNION ALL
SELECT 'type_orders', product_type, count(*)
FROM gold_orders JOIN gold_products USING (product_id) GROUP BY product_type
UNION ALL
SELECT 'type_avg', product_type, avg(order_total_purchases)
FROM gold_orders JOIN gold_products USING (product_id) GROUP BY product_type
UNION ALL
SELECT 'city', city, sum(order_total_purchases)
FROM gold_orders JOIN gold_customers USING (customer_id) GROUP BY city
UNION ALL
SELECT 'segment', customer_segment, sum(order_total_purchases)
FROM gold_orders JOIN gold_customers USING (customer_id) GROUP BY customer_segment
