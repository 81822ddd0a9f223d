SELECT
    location_id,
    day AS shift_date,
    IF(up > down, 'up', 'down') AS direction,
    greatest(up, down) / 112 AS score,
    baseline / 28 AS baseline_rate,
    n AS order_count
FROM order_rate_scores
WHERE is_shift
