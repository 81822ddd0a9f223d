WITH RECURSIVE sightings AS (
    SELECT DISTINCT primary_key, primary_key_alt FROM order_snapshots WHERE primary_key IS NOT NULL
),
links AS (
    SELECT a.primary_key AS near, b.primary_key AS far
    FROM sightings a
    JOIN sightings b USING (primary_key_alt)
    WHERE NOT contains(primary_key_alt, ' - NaT - ')
),
reachable AS (
    SELECT primary_key, primary_key AS other FROM sightings
    UNION
    SELECT primary_key, far FROM reachable JOIN links ON other = near
)
SELECT primary_key, min(other) AS group_key, count(*) AS group_size FROM reachable GROUP BY primary_key
