, ordered AS (
    SELECT request_id, requested_at, task, month_arg,
        row_number() OVER (ORDER BY requested_at, request_id) AS seq,
        coalesce(regexp_full_match(month_arg, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS valid,
        'yellow_tripdata_' || month_arg || '.parquet' AS name
    FROM load_requests
),
bronze_requests AS (
    -- Per valid bronze request: visible deliveries of its file and the earliest conforming one.
    SELECT o.seq, o.name,
        count(d.arrival_id) AS visible,
        arg_min(CASE WHEN d.conforms THEN d.arrival_id END, CASE WHEN d.conforms THEN (d.arrived_at, d.arrival_id) END) AS first_conforming
    FROM ordered o
    LEFT JOIN conformed d ON d.file_name = o.name AND d.arrived_at <= o.requested_at
    WHERE o.task = 'ingest_bronze' AND o.valid
    GROUP BY o.seq, o.name
),
first_bronze AS (
    SELECT name, min(seq) AS seq FROM bronze_requests WHERE first_conforming IS NOT NULL GROUP BY name
),
loaded_delivery AS (
    SELECT b.name, b.first_conforming AS arrival_id FROM bronze_requests b JOIN first_bronze f USING (name, seq)
),
first_silver AS (
    SELECT o.name, min(o.seq) AS seq
    FROM ordered o JOIN first_bronze f ON f.name = o.name AND o.seq > f.seq
    WHERE o.task = 'ingest_silver' AND o.valid
    GROUP BY o.name
),
delivery_rows AS (SELECT arrival_id, count(*) AS n FROM taxi_trips GROUP BY arrival_id),
file_silver_rows AS (SELECT _source_file AS name, count(*) AS n FROM silver GROUP BY 1)
SELECT o.request_id, o.task,
    CASE
        WHEN o.task NOT IN ('ingest_bronze', 'ingest_silver') THEN 'done'
        WHEN NOT o.valid THEN 'invalid_month'
        WHEN o.task = 'ingest_bronze' AND o.seq > fb.seq THEN 'skipped'
        WHEN o.task = 'ingest_bronze' AND o.seq = fb.seq THEN 'loaded'
        WHEN o.task = 'ingest_bronze' AND br.visible = 0 THEN 'no_file'
        WHEN o.task = 'ingest_bronze' THEN 'rejected'
        WHEN o.seq > fs.seq THEN 'skipped'
        WHEN o.seq = fs.seq THEN 'loaded'
        ELSE 'no_input'
    END AS status,
    CASE
        WHEN o.valid AND o.task = 'ingest_bronze' AND o.seq = fb.seq THEN coalesce(dr.n, 0)
        WHEN o.valid AND o.task = 'ingest_silver' AND o.seq = fs.seq THEN coalesce(sr.n, 0)
        ELSE 0
    END::BIGINT AS rows_written
FROM ordered o
LEFT JOIN bronze_requests br ON br.seq = o.seq
LEFT JOIN first_bronze fb ON fb.name = o.name
LEFT JOIN first_silver fs ON fs.name = o.name
LEFT JOIN loaded_delivery ld ON ld.name = o.name
LEFT JOIN delivery_rows dr ON dr.arrival_id = ld.arrival_id
LEFT JOIN file_silver_rows sr ON sr.name = o.name
