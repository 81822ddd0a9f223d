-- An order's tier is the length of the longest chain of orders, each surpassing the next, that ends in it.
WITH RECURSIVE chains(receipt_id, length) AS (
    SELECT receipt_id, 1 FROM rated_deliveries
    UNION
    SELECT loser, length + 1
    FROM chains
    JOIN outranking_deliveries ON winner = receipt_id
    WHERE is_same_site AND length <= 3
)
SELECT d.*, max(length) AS tier
FROM rated_deliveries d
JOIN chains USING (receipt_id)
GROUP BY ALL
HAVING tier <= 3
