WITH rejected AS (SELECT * FROM export_records WHERE NOT is_readable),
fields AS (
    SELECT file_id, record_no, unreadable, unnest(map_keys(value)) AS header, unnest(map_values(value)) AS text
    FROM rejected
),
reread AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(text, '\d\d\.\d\d\.\d{4} \d\d:\d\d') THEN try_strptime(text, '%d.%m.%Y %H:%M')
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))
        END AS moment,
        try_cast(replace(regexp_extract(text, '^[+-]?(\d+[.,]?\d*|[.,]\d+)$'), ',', '.') AS DECIMAL(18, 2)) AS amount,
        list_contains(unreadable, header) AND CASE
            WHEN header LIKE '%TimeUTC' THEN moment IS NULL
            WHEN regexp_matches(header, 'I[dD]$|Minutes$|^Is') THEN true
            ELSE amount IS NULL
        END AS is_bad
    FROM fields
),
judged AS (
    SELECT
        file_id,
        record_no,
        string_agg(header, ',' ORDER BY header) FILTER (is_bad) AS bad_headers,
        any_value(moment) FILTER (header = 'CreatedTimeUTC') AS created,
        any_value(moment) FILTER (header = 'PickupTimeUTC') AS pickup,
        any_value(amount) FILTER (header = 'SubTotal') AS subtotal
    FROM reread
    GROUP BY ALL
)
SELECT
    feed, file_id, file_name, record_no,
    CASE
        WHEN list_count(unreadable) < len(unreadable) THEN 'surplus_fields'
        WHEN bad_headers IS NOT NULL THEN 'unreadable'
        ELSE 'recovered'
    END AS outcome,
    IF(outcome = 'unreadable', bad_headers, NULL) AS bad_columns,
    IF(outcome = 'recovered', value['OrderID'], NULL) AS order_id,
    IF(outcome = 'recovered', created, NULL) AS created_time_utc,
    IF(outcome = 'recovered', pickup, NULL) AS pickup_time_utc,
    IF(outcome = 'recovered', subtotal, NULL) AS sub_total
FROM rejected
JOIN judged USING (file_id, record_no)
