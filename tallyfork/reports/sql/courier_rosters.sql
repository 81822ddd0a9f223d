-- Couriers leave in the order in which they came back, so the n-th back takes the (n + couriers)-th trip.
WITH RECURSIVE trips AS (
    SELECT
        receipt_id,
        location_id,
        timezone('Europe/Berlin', timezone('UTC', pickup))::DATE AS roster_date,
        pickup AS leaves_utc,
        2 * delivery_minutes::BIGINT AS trip_minutes,
        pickup + to_minutes(trip_minutes) AS back
    FROM kitchen_periods
    WHERE delivered IS NOT NULL
),
under_way AS (
    SELECT t.receipt_id, count(*) AS out_then
    FROM trips t
    JOIN trips o USING (location_id, roster_date)
    WHERE o.leaves_utc <= t.leaves_utc AND t.leaves_utc < o.back
    GROUP BY t.receipt_id
),
numbered AS (
    SELECT
        *,
        max(out_then) OVER (PARTITION BY location_id, roster_date) AS couriers,
        row_number() OVER (PARTITION BY location_id, roster_date ORDER BY leaves_utc, receipt_id) AS nth_out,
        row_number() OVER (PARTITION BY location_id, roster_date ORDER BY back, receipt_id) AS nth_back
    FROM trips
    JOIN under_way USING (receipt_id)
),
dealt AS (
    SELECT *, nth_out AS courier, NULL::BIGINT AS previous_receipt_id, NULL::DOUBLE AS waited_minutes
    FROM numbered
    WHERE nth_out <= couriers
    UNION ALL
    SELECT t.*, d.courier, d.receipt_id, (epoch_us(t.leaves_utc) - epoch_us(d.back)) / 60e6
    FROM dealt d
    JOIN numbered t
        ON t.location_id = d.location_id AND t.roster_date = d.roster_date AND t.nth_out = d.nth_back + d.couriers
)
SELECT
    receipt_id, location_id, roster_date, courier, couriers,
    leaves_utc, trip_minutes, previous_receipt_id, waited_minutes
FROM dealt
