-- Customers with their stored product and that product's stored order.
SELECT
    c.customer_id, c.city, c.age, c.gender, p.product_id, p.product_name, o.order_date,
    o.order_total_purchases
FROM gold_customers AS c
JOIN gold_products AS p ON p.product_id = c.product_id
JOIN gold_orders AS o ON o.order_id = p.order_id
