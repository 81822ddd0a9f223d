-- Adds the keys, the site and the standard labels to the table `raw_rows`, which is either feed.
WITH typed_rows AS (
    SELECT
        r.* EXCLUDE (order_id, channel, order_status),
        r.order_id AS raw_order_id,
        '#' || IF(
            len(string_split(r.order_id, 'E+')) = 2 AND regexp_matches(r.order_id, 'E\+\d+$'),
            replace(split_part(r.order_id, 'E+', 1), '.', '') || 'E'
                || (try_cast(split_part(r.order_id, 'E+', 2) AS HUGEINT) - 2),
            r.order_id
        ) AS order_id,
        replace(r.channel, 'TakeAway Com', 'Lieferando') AS channel,
        array_to_string([
            upper(piece[1]) || lower(piece[2:])
            FOR piece IN regexp_extract_all(replace(r.order_status, '_', ' '), '\pL+|\PL+')
        ], '') AS order_status,
        timezone('Europe/Berlin', timezone('UTC', created_time_utc)) AS placed,
        timezone('Europe/Berlin', timezone('UTC', pickup_time_utc)) AS pickup,
        placed::DATE AS order_placed_date,
        strftime(placed, '%H:%M:%S') AS order_placed_time,
        a.alias_name,
        IF(order_placed_date <= m.through_date, m.to_name, a.alias_name) AS location,
        IF(IF(brands IS NULL, a.alias_name, split_part(brands, ',', 1)) ILIKE '%beast%', 'Beast', 'House') AS brand
    FROM raw_rows r
    LEFT JOIN (SELECT location_name AS spelling, min(cleaned_name) AS alias_name FROM location_aliases GROUP BY ALL) a
        ON spelling = translate(regexp_replace(location_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'öü', 'ou')
    LEFT JOIN location_moves m ON m.from_name = a.alias_name
)
SELECT
    *,
    order_id || ' - ' || location || ' - ' || coalesce(strftime(placed, '%Y-%m-%d'), 'NaT') AS primary_key,
    order_id || ' - ' || coalesce(strftime(pickup, '%Y-%m-%d - %H:%M:%S'), 'NaT - NaT')
        || ' - ' || coalesce(regexp_replace(sub_total::VARCHAR, '0$', ''), 'nan') AS primary_key_alt,
    location || ' - ' || brand AS loc_with_brand,
    sub_total AS gross_aov
FROM {with_repaired_products}
