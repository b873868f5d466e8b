SELECT load_id::BIGINT AS version, NULL::VARCHAR AS committed_utc, operation, source_file,
    added_rows::BIGINT AS added_rows, total_rows,
    load_id = max(load_id) OVER () AS is_current
FROM ledger WHERE table_name = 'silver.yellow_taxi_cleaned'
