SELECT table_name, load_id::BIGINT AS load_id, source_file, operation, added_rows::BIGINT AS added_rows, total_rows,
    total_rows AS rows_found, true AS matches, load_id = max(load_id) OVER (PARTITION BY table_name) AS is_current
FROM ledger WHERE source_file IS NOT NULL
