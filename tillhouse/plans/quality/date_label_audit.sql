-- Dated orders whose year or month label is not that of their date.
WITH checked AS (
    SELECT
        *,
        order_year IS DISTINCT FROM year(order_date) AS wrong_year,
        order_month IS DISTINCT FROM monthname(order_date) AS wrong_month
    FROM gold_orders
    WHERE order_date IS NOT NULL
)
SELECT
    year(order_date)::INTEGER AS calendar_year,
    count(*) AS order_count,
    count(*) FILTER (wrong_year) AS wrong_year_orders,
    count(*) FILTER (wrong_month) AS wrong_month_orders,
    coalesce(sum(order_total_purchases) FILTER (wrong_month), 0)::BIGINT AS misfiled_units
FROM checked
GROUP BY ALL
