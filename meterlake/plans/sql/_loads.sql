, bronze_counts AS (SELECT _source_file, count(*) AS n FROM bronze GROUP BY 1),
silver_counts AS (SELECT _source_file, count(*) AS n FROM silver GROUP BY 1),
file_loads AS (
    SELECT a.file_name, a.arrival_id,
        row_number() OVER (ORDER BY a.arrived_at, a.arrival_id) AS load_id,
        coalesce(b.n, 0) AS bronze_rows, coalesce(s.n, 0) AS silver_rows
    FROM accepted a
    LEFT JOIN bronze_counts b ON b._source_file = a.file_name
    LEFT JOIN silver_counts s ON s._source_file = a.file_name
),
ledger AS (
    SELECT 'bronze.yellow_taxi_raw' AS table_name, load_id, file_name AS source_file, 'append' AS operation,
        bronze_rows AS added_rows, (sum(bronze_rows) OVER (ORDER BY load_id))::BIGINT AS total_rows
    FROM file_loads
    UNION ALL
    SELECT 'silver.yellow_taxi_cleaned', load_id, file_name, 'append',
        silver_rows, (sum(silver_rows) OVER (ORDER BY load_id))::BIGINT
    FROM file_loads
    UNION ALL SELECT 'gold.trips_by_hour', 1, NULL, 'overwrite', count(*), count(*) FROM gold_trips_by_hour
    UNION ALL SELECT 'gold.trips_by_payment', 1, NULL, 'overwrite', count(*), count(*) FROM gold_trips_by_payment
    UNION ALL SELECT 'gold.vendor_summary', 1, NULL, 'overwrite', count(*), count(*) FROM gold_vendor_summary
    UNION ALL SELECT 'gold.daily_summary', 1, NULL, 'overwrite', count(*), count(*) FROM gold_daily_summary
)
