WITH sold AS (
    SELECT
        location,
        date_trunc('month', order_placed_date)::DATE AS order_month,
        product_name,
        sum(total_item_cost) AS amount,
        sum(item_quantity)::DOUBLE AS quantity,
        count(DISTINCT primary_key) AS order_count
    FROM exact_item_fact
    WHERE order_status IN ('Delivered', 'Auto Finalized') AND is_test_order IS NOT TRUE AND product_plu <> 'x-xx-xxxx-x'
    GROUP BY ALL
)
SELECT
    location,
    order_month,
    (row_number() OVER (site_month ORDER BY amount DESC, product_name))::INTEGER AS sales_rank,
    product_name,
    amount::DOUBLE AS revenue,
    quantity,
    order_count,
    revenue / nullif(sum(amount) OVER site_month, 0) AS revenue_share
FROM sold
WINDOW site_month AS (PARTITION BY location, order_month)
QUALIFY sales_rank <= 10
