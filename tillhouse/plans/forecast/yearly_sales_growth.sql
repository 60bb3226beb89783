-- Orders, units and money per calendar year, and as multiples of the year before.
WITH years AS (
    SELECT
        year(order_date)::INTEGER AS calendar_year,
        count(*) AS order_count,
        sum(order_total_purchases)::BIGINT AS total_units,
        sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS total_amount
    FROM gold_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.order_count / previous.order_count AS order_growth,
    this.total_units / nullif(previous.total_units, 0) AS unit_growth,
    this.total_amount / nullif(previous.total_amount, 0) AS amount_growth
FROM years AS this LEFT JOIN years AS previous ON previous.calendar_year = this.calendar_year - 1
ORDER BY this.calendar_year
