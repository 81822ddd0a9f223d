WITH latest AS (
    SELECT *, days_seen >= 28 AND NOT is_shift AS has_baseline
    FROM order_rate_scores
    QUALIFY day = max(day) OVER (PARTITION BY location_id)
)
SELECT
    location_id,
    last_day AS judged_through,
    IF(has_baseline, baseline / 28, NULL) AS baseline_rate,
    IF(has_baseline, up / 112, NULL) AS up_score,
    IF(has_baseline, down / 112, NULL) AS down_score,
    IF(has_baseline, (8 * baseline + 560) / 112, NULL) AS alert_limit
FROM latest
