SELECT table_name, load_id::BIGINT AS load_id, source_file, operation, NULL::TIMESTAMP AS committed_at,
    added_rows::BIGINT AS added_rows, total_rows
FROM ledger
