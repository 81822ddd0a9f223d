SELECT a.receipt_id AS winner, b.receipt_id AS loser, a.location_id = b.location_id AS is_same_site
FROM rated_deliveries a
JOIN rated_deliveries b
    ON a.delivery_cost >= b.delivery_cost
    AND a.delivery_time_in_minutes >= b.delivery_time_in_minutes
    AND a.sub_total >= b.sub_total
WHERE (a.delivery_cost, a.delivery_time_in_minutes, a.sub_total)
    <> (b.delivery_cost, b.delivery_time_in_minutes, b.sub_total)
