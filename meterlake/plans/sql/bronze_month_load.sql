SELECT *, NULL::TIMESTAMP AS _ingested_at FROM bronze
