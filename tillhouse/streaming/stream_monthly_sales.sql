-- Orders, units and money per calendar month.
SELECT
    strftime(order_date, '%Y-%m') AS order_ym,
    count(*) AS order_count,
    sum(order_total_purchases)::BIGINT AS total_units,
    sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS total_amount
FROM gold_orders
GROUP BY order_ym
