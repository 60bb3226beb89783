-- The order columns of the wide gold table.
SELECT
    order_id, order_date, ship_date, delivery_date, order_year, order_month, order_time,
    order_total_purchases, order_amount AS price, order_total_amount, shipping_method,
    payment_method, order_status, product_id, customer_id
FROM gold_transactions
