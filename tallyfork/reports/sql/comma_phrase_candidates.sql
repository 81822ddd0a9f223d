SELECT
    string_split(pieces[place - 1], ' ')[-1] || ', ' || string_split(pieces[place], ' ')[1] AS phrase,
    count(*) AS occurrences,
    count(DISTINCT primary_key) AS order_count,
    min(primary_key) AS example_key
FROM (
    SELECT primary_key, string_split(product_name, ', ') AS pieces, unnest(range(2, len(pieces) + 1)) AS place
    FROM clean_orders
)
WHERE NOT regexp_matches(pieces[place], '^-?\d+(\.\d+)? ')
GROUP BY phrase
