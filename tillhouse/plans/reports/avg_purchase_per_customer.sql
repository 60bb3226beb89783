-- Mean units per order for each customer.
SELECT customer_id, avg(order_total_purchases) AS avg_purchase
FROM gold_orders
GROUP BY customer_id
