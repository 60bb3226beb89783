-- The line's next twelve months, each moved by how far that month of the year lay off the line.
WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day, sum(order_total_amount) AS y
    FROM gold_orders
    WHERE order_date IS NOT NULL AND isfinite(order_total_amount)
    GROUP BY ALL
), indexed AS (
    SELECT *, row_number() OVER (ORDER BY first_day) - 1 AS x FROM months
), line AS (
    SELECT
        max(first_day) AS last_day,
        max(x) AS last_x,
        if(count(*) = 1, 0, regr_slope(y, x)) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM indexed
    HAVING count(*) > 0
), effects AS (
    SELECT month(first_day) AS month_no, avg(y - intercept - slope * x) AS effect
    FROM indexed, line
    GROUP BY ALL
), future AS (
    SELECT unnest(range(1, 13)) AS ahead, * FROM line
)
SELECT
    strftime(last_day + to_months(ahead::INTEGER), '%Y-%m') AS order_ym,
    intercept + slope * (last_x + ahead) AS trend_sales,
    coalesce(effect, 0) AS seasonal_effect,
    trend_sales + seasonal_effect AS predicted_sales
FROM future LEFT JOIN effects ON month_no = month(last_day + to_months(ahead::INTEGER))
