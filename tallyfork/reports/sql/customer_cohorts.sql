WITH dated AS (
    SELECT *, date_trunc('month', min(local_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM receipts
    WHERE customer_id IS NOT NULL AND created_time_utc IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, local_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS order_count,
    coalesce(sum(sub_total), 0)::DOUBLE AS revenue,
    active_customers / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
