, kept AS (
    SELECT file_name, bronze_rows, silver_rows FROM file_loads
    WHERE load_id < coalesce((SELECT load_id FROM file_loads WHERE file_name = 'yellow_tripdata_2024-06.parquet'), 1000000)
),
restored AS (SELECT * FROM silver WHERE _source_file IN (SELECT file_name FROM kept))
SELECT table_name, max(total_rows) AS rows_before,
    CASE table_name
        WHEN 'bronze.yellow_taxi_raw' THEN (SELECT coalesce(sum(bronze_rows), 0) FROM kept)
        WHEN 'silver.yellow_taxi_cleaned' THEN (SELECT coalesce(sum(silver_rows), 0) FROM kept)
        WHEN 'gold.trips_by_hour' THEN (SELECT count(DISTINCT pickup_hour) FROM restored)
        WHEN 'gold.trips_by_payment' THEN (SELECT count(DISTINCT payment_type) FROM restored)
        WHEN 'gold.vendor_summary' THEN (SELECT count(DISTINCT vendor_name) FROM restored)
        ELSE (SELECT count(DISTINCT pickup_datetime::DATE) FROM restored) END::BIGINT AS rows_after
FROM ledger GROUP BY table_name
