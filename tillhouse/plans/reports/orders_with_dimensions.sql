-- Orders with the attributes of their own customer and product.
SELECT
    o.order_id, o.customer_id, o.product_id, o.order_date, o.order_total_purchases,
    o.order_total_amount, c.city, c.country, c.customer_segment, p.product_name,
    p.product_category, p.product_brand, p.product_type
FROM gold_orders AS o
JOIN gold_customers AS c ON c.customer_id = o.customer_id
JOIN gold_products AS p ON p.product_id = o.product_id
