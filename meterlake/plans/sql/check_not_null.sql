SELECT 'stg_daily_summary' AS model, 'pickup_date' AS column_name, count(*) FILTER (WHERE pickup_date IS NULL) AS failures FROM stg_daily_summary
UNION ALL SELECT 'stg_daily_summary', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM stg_daily_summary
UNION ALL SELECT 'stg_daily_summary', 'total_revenue', count(*) FILTER (WHERE total_revenue IS NULL) FROM stg_daily_summary
UNION ALL SELECT 'stg_daily_summary', 'avg_fare', count(*) FILTER (WHERE avg_fare IS NULL) FROM stg_daily_summary
UNION ALL SELECT 'stg_trips_by_hour', 'pickup_hour', count(*) FILTER (WHERE pickup_hour IS NULL) FROM stg_trips_by_hour
UNION ALL SELECT 'stg_trips_by_hour', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM stg_trips_by_hour
UNION ALL SELECT 'stg_trips_by_payment', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM stg_trips_by_payment
UNION ALL SELECT 'stg_vendor_summary', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM stg_vendor_summary
UNION ALL SELECT 'peak_hours', 'pickup_hour', count(*) FILTER (WHERE pickup_hour IS NULL) FROM peak_hours
UNION ALL SELECT 'peak_hours', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM peak_hours
UNION ALL SELECT 'revenue_by_payment', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM revenue_by_payment
UNION ALL SELECT 'revenue_by_payment', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM revenue_by_payment
UNION ALL SELECT 'vendor_comparison', 'vendor_name', count(*) FILTER (WHERE vendor_name IS NULL) FROM vendor_comparison
UNION ALL SELECT 'vendor_comparison', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM vendor_comparison
UNION ALL SELECT 'weekly_trends', 'pickup_date', count(*) FILTER (WHERE pickup_date IS NULL) FROM weekly_trends
UNION ALL SELECT 'weekly_trends', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM weekly_trends
