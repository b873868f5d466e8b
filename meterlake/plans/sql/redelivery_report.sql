, ranked AS (
    SELECT file_name, arrival_id,
        row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, arrival_id) AS nth,
        count(*) OVER (PARTITION BY file_name) AS deliveries,
        max(CASE WHEN decision = 'accepted' THEN arrival_id END) OVER (PARTITION BY file_name) AS loaded_arrival_id
    FROM decisions
),
pairs AS (
    SELECT file_name, arrival_id, loaded_arrival_id FROM ranked WHERE deliveries > 1 AND nth > 1
),
sides AS (
    SELECT arrival_id AS pair, arrival_id AS src, 'new' AS side FROM pairs
    UNION ALL
    SELECT arrival_id, loaded_arrival_id, 'loaded' FROM pairs WHERE loaded_arrival_id IS NOT NULL
),
per_row AS (
    SELECT s.pair, t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count,
        t.trip_distance, t.RatecodeID, t.store_and_fwd_flag, t.PULocationID, t.DOLocationID,
        t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
        t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.Airport_fee,
        count(*) FILTER (WHERE s.side = 'loaded') AS l, count(*) FILTER (WHERE s.side = 'new') AS n
    FROM taxi_trips t JOIN sides s ON t.arrival_id = s.src
    GROUP BY ALL
),
per_pair AS (
    SELECT pair, sum(l) AS rows_loaded, sum(n) AS rows_new,
        sum(greatest(l - n, 0)) AS only_in_loaded, sum(greatest(n - l, 0)) AS only_in_new
    FROM per_row GROUP BY pair
)
SELECT p.file_name, p.arrival_id, p.loaded_arrival_id,
    coalesce(q.rows_loaded, 0)::BIGINT AS rows_loaded, coalesce(q.rows_new, 0)::BIGINT AS rows_new,
    coalesce(q.only_in_loaded, 0)::BIGINT AS only_in_loaded, coalesce(q.only_in_new, 0)::BIGINT AS only_in_new
FROM pairs p LEFT JOIN per_pair q ON p.arrival_id = q.pair
