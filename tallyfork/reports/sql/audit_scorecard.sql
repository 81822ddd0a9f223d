SELECT
    location,
    date_trunc('month', order_placed_date)::DATE AS order_month,
    count(*) AS order_count,
    count(*) FILTER (aov_check = 'OK') AS ok_orders,
    count(*) FILTER (aov_check = 'Multiple Entries') AS multiple_entry_orders,
    count(*) FILTER (aov_check = 'Price Discrepancies') AS discrepant_orders,
    count(*) FILTER (aov_check IS NULL) AS unaudited_orders,
    coalesce(sum(abs(price_difference)), 0)::DOUBLE AS absolute_difference,
    ok_orders / order_count AS ok_share
FROM clean_orders
LEFT JOIN audit_order_totals USING (primary_key)
GROUP BY location, order_month
