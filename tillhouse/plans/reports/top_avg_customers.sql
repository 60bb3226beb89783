-- The ten customers with the most units per order.
WITH totals AS (
    SELECT customer_id, avg(order_total_purchases) AS avg_purchase
    FROM gold_orders
    GROUP BY customer_id
)
SELECT (row_number() OVER ranking)::INTEGER AS place, *
FROM totals
WINDOW ranking AS (ORDER BY avg_purchase DESC NULLS LAST, customer_id NULLS LAST)
ORDER BY place
LIMIT 10
