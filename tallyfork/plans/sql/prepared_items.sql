-- The item rows that aren't known to be bad, with prices in euros. Rounding is half to even:
-- round() goes away from zero, which is wrong exactly when the rest over two cents is half a cent.
WITH in_euros AS (
    SELECT
        * EXCLUDE (item_price),
        item_price::DECIMAL(28, 2) * 0.01 AS exact_price,
        IF(abs(exact_price) % 0.02 = 0.005, trunc(exact_price, 2), round(exact_price, 2))::DECIMAL(18, 2) AS euros,
        euros::DECIMAL(26, 2) * item_quantities AS exact_cost
    FROM all_item_rows
    ANTI JOIN order_exclusions USING (primary_key)
    WHERE order_status IS DISTINCT FROM 'Duplicate'
)
SELECT
    primary_key, primary_key_alt, location, loc_with_brand, brand, order_id, order_placed_date, order_placed_time,
    channel, order_status, gross_aov, product_plu, product_name,
    euros AS item_price,
    item_quantities AS item_quantity,
    IF(abs(exact_cost) % 0.02 = 0.005, trunc(exact_cost, 2), round(exact_cost, 2))::DECIMAL(18, 2) AS total_item_cost,
    primary_key_alt || ' ' || IF(product_plu = 'Missing', product_name, product_plu) AS primary_key_item
FROM in_euros
