, followed_by AS (
    SELECT d.dropoff_location_id, hour(d.dropoff_datetime)::BIGINT AS dropoff_hour,
        epoch_us(min(p.pickup_datetime)) - epoch_us(d.dropoff_datetime) AS wait
    FROM (SELECT row_number() OVER () AS i, * FROM silver) d
    LEFT JOIN silver p ON p.pickup_location_id = d.dropoff_location_id AND p.pickup_datetime >= d.dropoff_datetime
        AND p.pickup_datetime <= d.dropoff_datetime + INTERVAL 30 MINUTE
    WHERE d.dropoff_datetime > d.pickup_datetime
    GROUP BY d.i, d.dropoff_location_id, d.dropoff_datetime
)
SELECT dropoff_location_id, dropoff_hour, count(*) AS dropoffs, count(wait) AS followed,
    (20000 * count(wait) + count(*)) // (2 * count(*)) / 1e2 AS pct_followed,
    (200 * sum(wait) + 60000000 * count(wait)) // (120000000 * count(wait)) / 1e2 AS avg_wait_minutes
FROM followed_by GROUP BY 1, 2
