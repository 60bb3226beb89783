-- Units and money per customer city.
SELECT
    city,
    sum(order_total_purchases)::BIGINT AS total_revenue,
    sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS total_amount
FROM gold_orders JOIN gold_customers USING (customer_id)
GROUP BY city
ORDER BY total_revenue DESC NULLS LAST, city NULLS LAST
