-- The ten cities with the most units.
WITH totals AS (
    SELECT city, sum(order_total_purchases)::BIGINT AS total_revenue
    FROM gold_orders JOIN gold_customers USING (customer_id)
    GROUP BY city
)
SELECT (row_number() OVER ranking)::INTEGER AS place, *
FROM totals
WINDOW ranking AS (ORDER BY total_revenue DESC NULLS LAST, city NULLS LAST)
ORDER BY place
LIMIT 10
