SELECT *, NULL::TIMESTAMP AS _created_at FROM stg_daily_summary
