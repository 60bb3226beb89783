-- Days to ship and in transit per segment, against that segment's terms.
WITH terms(customer_segment, days_to_ship, fastest, slowest) AS (
    VALUES ('Regular', 4, 2, 3), ('Premium', 3, 1, 2), ('New', 4, 3, 4)
), timings AS (
    SELECT
        customer_segment,
        ship_date - order_date AS to_ship,
        delivery_date - ship_date AS in_transit,
        to_ship + in_transit IS NOT NULL AS timed
    FROM gold_transactions
)
SELECT
    customer_segment,
    count(*) AS order_count,
    count(*) FILTER (timed) AS timed_orders,
    avg(to_ship) FILTER (timed) AS avg_days_to_ship,
    avg(in_transit) FILTER (timed) AS avg_days_in_transit,
    sum((to_ship != days_to_ship OR in_transit NOT BETWEEN fastest AND slowest)::INTEGER)
        FILTER (timed)::BIGINT AS off_terms_orders
FROM timings LEFT JOIN terms USING (customer_segment)
GROUP BY customer_segment
