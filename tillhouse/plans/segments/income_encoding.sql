-- The income classes numbered by their customers, null last.
WITH first_orders AS (
    SELECT first(income ORDER BY order_date NULLS LAST, order_id) AS income
    FROM gold_transactions
    GROUP BY customer_id
)
SELECT
    income,
    count(*) AS customers,
    (row_number() OVER (ORDER BY income IS NULL, count(*) DESC, income) - 1)::INTEGER
        AS income_encoded
FROM first_orders
GROUP BY income
