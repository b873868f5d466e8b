SELECT 'stg_daily_summary' AS model, 'pickup_date' AS column_name, (SELECT count(*) FROM (SELECT pickup_date FROM stg_daily_summary WHERE pickup_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'stg_trips_by_hour', 'pickup_hour', (SELECT count(*) FROM (SELECT pickup_hour FROM stg_trips_by_hour WHERE pickup_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'peak_hours', 'pickup_hour', (SELECT count(*) FROM (SELECT pickup_hour FROM peak_hours WHERE pickup_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'revenue_by_payment', 'payment_type', (SELECT count(*) FROM (SELECT payment_type FROM revenue_by_payment WHERE payment_type IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'vendor_comparison', 'vendor_name', (SELECT count(*) FROM (SELECT vendor_name FROM vendor_comparison WHERE vendor_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'weekly_trends', 'pickup_date', (SELECT count(*) FROM (SELECT pickup_date FROM weekly_trends WHERE pickup_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
