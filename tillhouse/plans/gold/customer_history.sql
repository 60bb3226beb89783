-- The periods in which a customer's place, income and segment stayed the same.
WITH days AS (
    SELECT
        customer_id, order_date, city, state_name, country, income, customer_segment,
        [city, state_name, country, income, customer_segment] AS profile
    FROM gold_transactions
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id DESC) = 1
), changes AS (
    SELECT *
    FROM days
    QUALIFY lag(profile) OVER (PARTITION BY customer_id ORDER BY order_date)
        IS DISTINCT FROM profile
)
SELECT
    customer_id,
    (row_number() OVER in_time)::INTEGER AS period_no,
    order_date AS valid_from,
    lead(order_date) OVER in_time AS valid_to,
    city, state_name, country, income, customer_segment
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
