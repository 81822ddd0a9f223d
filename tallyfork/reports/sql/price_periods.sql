WITH charged AS (
    SELECT
        location_id,
        product_plus,
        timezone('Europe/Berlin', timezone('UTC', created_time_utc))::DATE AS selling_day,
        item_price,
        count(*) AS times
    FROM item_feed
    WHERE COLUMNS(['location_id', 'created_time_utc', 'item_price']) IS NOT NULL AND product_plus[1] IN ('P', 'M')
    GROUP BY ALL
),
daily AS (
    SELECT location_id, product_plus, selling_day, first(item_price ORDER BY times DESC, item_price) AS price_cents
    FROM charged
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY location_id, product_plus ORDER BY selling_day)
            - row_number() OVER (PARTITION BY location_id, product_plus, price_cents ORDER BY selling_day) AS run
    FROM daily
)
SELECT
    location_id,
    product_plus,
    min(selling_day) AS first_date,
    max(selling_day) AS last_date,
    price_cents,
    count(*) AS selling_days,
    lag(price_cents) OVER (PARTITION BY location_id, product_plus ORDER BY min(selling_day)) AS previous_price_cents
FROM runs
GROUP BY location_id, product_plus, price_cents, run
