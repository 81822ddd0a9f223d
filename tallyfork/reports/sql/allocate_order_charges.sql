WITH products AS (
    SELECT
        primary_key, product_plu, product_name,
        sum(total_item_cost) AS revenue,
        [any_value(promotions_on_items), any_value(delivery_fee), any_value(tips)] AS amounts
    FROM exact_item_fact
    GROUP BY primary_key, product_plu, product_name
),
weighted AS (
    SELECT
        *,
        IF(max(revenue) OVER (PARTITION BY primary_key) > 0, (greatest(revenue, 0) * 100000)::HUGEINT, 1) AS weight
    FROM products
),
parts AS (
    SELECT
        *,
        (abs(amounts[charge]) * 100)::HUGEINT AS cents,
        sum(weight) OVER (PARTITION BY primary_key, charge) AS weights
    FROM weighted, range(1, 4) charges(charge)
),
shares AS (
    SELECT
        *,
        cents - sum(cents * weight // weights) OVER (PARTITION BY primary_key, charge) AS left_over,
        row_number() OVER (
            PARTITION BY primary_key, charge ORDER BY cents * weight % weights DESC, product_plu, product_name
        ) AS place,
        ((cents * weight // weights + (place <= left_over)::INTEGER)::BIGINT * sign(amounts[charge]) * 0.01)
            ::DECIMAL(18, 2) AS share
    FROM parts
)
SELECT
    primary_key, product_plu, product_name,
    any_value(revenue)::DOUBLE AS revenue,
    any_value(share) FILTER (charge = 1) AS promotion_share,
    any_value(share) FILTER (charge = 2) AS fee_share,
    any_value(share) FILTER (charge = 3) AS tips_share,
    (any_value(revenue) + coalesce(promotion_share, 0))::DOUBLE AS net_revenue
FROM shares
GROUP BY primary_key, product_plu, product_name
