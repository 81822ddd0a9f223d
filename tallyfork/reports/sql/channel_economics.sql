SELECT
    order_month,
    channel,
    count(*) AS order_count,
    coalesce(sum(gross_aov), 0)::DOUBLE AS revenue,
    coalesce(sum(promotions_on_items), 0)::DOUBLE AS promotions,
    coalesce(sum(delivery_fee), 0)::DOUBLE AS delivery_fees,
    promotions / nullif(revenue, 0) AS promotion_rate,
    revenue / nullif(sum(sum(gross_aov)) OVER (PARTITION BY order_month), 0) AS revenue_share,
    avg((rx_tip + driver_tip > 0)::INTEGER) AS tipped_share
FROM completed_orders
GROUP BY order_month, channel
