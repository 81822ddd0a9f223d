SELECT * REPLACE (
    gross_aov::DOUBLE AS gross_aov,
    food_aov::DOUBLE AS food_aov,
    dessert_aov::DOUBLE AS dessert_aov,
    drink_aov::DOUBLE AS drink_aov,
    promotions_on_items::DOUBLE AS promotions_on_items,
    delivery_fee::DOUBLE AS delivery_fee,
    tips::DOUBLE AS tips
)
FROM exact_order_fact
