-- Each month as forecast by the line through the twelve or more months before it.
WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day, sum(order_total_amount) AS y
    FROM gold_transactions
    WHERE order_date IS NOT NULL AND isfinite(order_total_amount)
    GROUP BY ALL
), indexed AS (
    SELECT *, row_number() OVER (ORDER BY first_day) - 1 AS x FROM months
), forecasts AS (
    SELECT
        strftime(tested.first_day, '%Y-%m') AS order_ym,
        tested.y AS order_total_amount,
        regr_intercept(past.y, past.x) + regr_slope(past.y, past.x) * tested.x AS trend_forecast,
        arg_max(past.y, past.x) AS naive_forecast
    FROM indexed AS tested JOIN indexed AS past ON past.x < tested.x
    WHERE tested.x >= 12
    GROUP BY tested.first_day, tested.x, tested.y
)
SELECT
    *,
    sqrt(avg(pow(order_total_amount - trend_forecast, 2)) OVER ()) AS trend_rmse,
    sqrt(avg(pow(order_total_amount - naive_forecast, 2)) OVER ()) AS naive_rmse
FROM forecasts
ORDER BY order_ym
