-- Units and money per customer segment.
SELECT
    customer_segment,
    sum(order_total_purchases)::BIGINT AS revenue,
    sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS total_amount
FROM gold_orders JOIN gold_customers USING (customer_id)
GROUP BY customer_segment
ORDER BY revenue DESC NULLS LAST, customer_segment NULLS LAST
