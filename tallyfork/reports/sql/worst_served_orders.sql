SELECT
    *,
    receipt_id NOT IN (SELECT loser FROM outranking_deliveries) AS is_chain_wide,
    (SELECT count(*) FROM outranking_deliveries WHERE winner = receipt_id) AS outranked_orders
FROM rated_deliveries
WHERE receipt_id NOT IN (SELECT loser FROM outranking_deliveries WHERE is_same_site)
