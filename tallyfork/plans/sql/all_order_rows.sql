WITH raw_rows AS (SELECT * FROM order_feed)
SELECT
    *,
    order_type AS delivery_type,
    discount_total AS promotions_on_items,
    delivery_cost AS delivery_fee,
    tip AS rx_tip,
    payment AS payment_type
FROM {with_standard_header}
