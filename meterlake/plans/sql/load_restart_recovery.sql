SELECT _source_file, count(*) AS rows, 1::BIGINT AS ledger_rows FROM bronze GROUP BY _source_file
