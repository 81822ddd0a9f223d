SELECT *, date_trunc('month', order_placed_date)::DATE AS order_month
FROM clean_orders
WHERE order_status IN ('Delivered', 'Auto Finalized') AND is_test_order IS NOT TRUE AND order_placed_date IS NOT NULL
