-- Customers in 30 equal bins of their mean units per order.
WITH averages AS (
    SELECT sum(order_total_purchases)::DOUBLE / count(order_total_purchases) AS v
    FROM gold_orders
    GROUP BY customer_id
    HAVING count(order_total_purchases) > 0
), extremes AS (
    SELECT min(v) AS lo, max(v) AS hi FROM averages HAVING count(*) > 0
), binned AS (
    SELECT if(hi = lo, 0, least(floor((v - lo) / (hi - lo) * 30), 29)) AS bin_no, v
    FROM (SELECT v, min(v) OVER () AS lo, max(v) OVER () AS hi FROM averages)
), bins AS (
    SELECT lo, hi, unnest(range(if(hi = lo, 1, 30))) AS bin_no FROM extremes
)
SELECT
    bins.bin_no::INTEGER AS bin_no,
    lo + bins.bin_no * (hi - lo) / 30 AS bin_start,
    lo + (bins.bin_no + 1) * (hi - lo) / 30 AS bin_end,
    count(v) AS customers
FROM bins LEFT JOIN binned ON binned.bin_no = bins.bin_no
GROUP BY ALL
ORDER BY bin_no
