SELECT _source_file, pickup_datetime, pickup_hour, pickup_location_id, dropoff_location_id, trip_distance, fare_amount,
    c / 1e2 AS fare_per_mile, low / 1e2 AS band_low, high / 1e2 AS band_high
FROM (
    SELECT *, min(c) FILTER (WHERE 100 * rank >= n) OVER hour AS low, min(c) FILTER (WHERE 100 * rank >= 99 * n) OVER hour AS high
    FROM (
        SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY c) AS rank, count(*) OVER (PARTITION BY pickup_hour) AS n
        FROM (SELECT *, (200 * c_fare + c_distance) // (2 * c_distance) AS c FROM cents)
    )
    WINDOW hour AS (PARTITION BY pickup_hour)
)
WHERE c < low OR c > high
