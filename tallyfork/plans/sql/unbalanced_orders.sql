-- The first line of each alternate key whose lines, rounded half to even, miss its subtotal.
SELECT *, gross_aov - line_sum AS residual
FROM (
    SELECT
        *,
        sum(total_item_cost) OVER (PARTITION BY primary_key_alt) AS exact_sum,
        IF(abs(exact_sum) % 0.02 = 0.005, trunc(exact_sum, 2), round(exact_sum, 2))::DECIMAL(28, 2) AS line_sum
    FROM exact_priced_lines
)
WHERE item_index = 1 AND gross_aov IS DISTINCT FROM line_sum
