SELECT 'stg_trips_by_hour' AS view_name, count(*) AS row_count FROM stg_trips_by_hour
UNION ALL SELECT 'stg_trips_by_payment', count(*) FROM stg_trips_by_payment
UNION ALL SELECT 'stg_vendor_summary', count(*) FROM stg_vendor_summary
UNION ALL SELECT 'stg_daily_summary', count(*) FROM stg_daily_summary
UNION ALL SELECT 'peak_hours', count(*) FROM peak_hours
UNION ALL SELECT 'revenue_by_payment', count(*) FROM revenue_by_payment
UNION ALL SELECT 'vendor_comparison', count(*) FROM vendor_comparison
UNION ALL SELECT 'weekly_trends', count(*) FROM weekly_trends
