-- Units and money per month name.
SELECT
    order_month,
    sum(order_total_purchases)::BIGINT AS total_sales,
    sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS total_amount
FROM gold_orders
GROUP BY order_month
ORDER BY total_sales DESC NULLS LAST, order_month NULLS LAST
