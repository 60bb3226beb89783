-- Each customer as their order with the lowest id describes them.
SELECT
    customer_id, customer_name, email AS customer_email, phone AS customer_phone, address, city,
    state_name, zipcode, country, age, gender, income, customer_segment, feedback, ratings,
    order_id, product_id
FROM gold_transactions
QUALIFY order_id = min(order_id) OVER (PARTITION BY customer_id)
