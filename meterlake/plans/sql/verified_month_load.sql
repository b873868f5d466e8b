, declared AS (
    SELECT arrival_id, sum(row_count)::BIGINT AS declared_rows, sum(total_cents)::BIGINT AS declared_cents
    FROM delivery_controls GROUP BY 1
),
found AS (
    SELECT arrival_id, count(*) AS found_rows,
        sum(CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE round(total_amount * 100)::BIGINT END)::BIGINT AS found_cents
    FROM taxi_trips GROUP BY 1
),
sent AS (
    SELECT c.*, declared_rows, coalesce(found_rows, 0) AS found_rows, declared_cents, coalesce(found_cents, 0) AS found_cents,
        conforms AND coalesce(declared_rows = coalesce(found_rows, 0) AND declared_cents = coalesce(found_cents, 0), false) AS good
    FROM conformed c LEFT JOIN declared USING (arrival_id) LEFT JOIN found USING (arrival_id)
)
SELECT s.arrival_id, s.file_name, s.declared_rows, s.found_rows, s.declared_cents, s.found_cents,
    CASE WHEN NOT s.conforms THEN 'rejected_schema'
        WHEN EXISTS (SELECT 1 FROM sent e WHERE e.good AND e.file_name = s.file_name
            AND (e.arrived_at, e.arrival_id) < (s.arrived_at, s.arrival_id)) THEN 'duplicate_name'
        WHEN s.declared_rows IS NULL THEN 'no_controls'
        WHEN NOT s.good THEN 'mismatch' ELSE 'loaded' END AS decision
FROM sent s
