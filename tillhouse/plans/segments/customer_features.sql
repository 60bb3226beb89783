-- Each customer's totals and means, and the age and income of their first order.
SELECT
    customer_id,
    sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS total_amount_spent,
    count(*) AS total_transactions,
    avg(order_amount) FILTER (isfinite(order_amount)) AS average_spend_per_transaction,
    sum(order_total_purchases)::BIGINT AS total_quantity_purchased,
    avg(ratings) AS average_rating,
    first(age ORDER BY order_date NULLS LAST, order_id) AS customer_age,
    first(income ORDER BY order_date NULLS LAST, order_id) AS income
FROM gold_transactions
GROUP BY customer_id
